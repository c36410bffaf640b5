-- Site days with successful crawls and no landed sighting.
SELECT spider_name AS source_site, started_at::DATE AS day, count(*) AS runs, coalesce(sum(listings_found), 0)::BIGINT AS listings_found
FROM april_runs r
WHERE status = 'completed'
  AND NOT EXISTS (SELECT 1 FROM april_sightings s WHERE s.source_site = r.spider_name AND s.scrape_date = r.started_at::DATE)
GROUP BY ALL
