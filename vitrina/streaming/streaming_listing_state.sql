-- Final state of the listing stream: per advert URL of accepted items, first
-- and last sighting and their number; active when last seen within 7 days of
-- the newest accepted sighting overall.
WITH a AS (
    SELECT source_url, scraped_at FROM raw_items
    WHERE source_url IS NOT NULL AND source_url <> ''
      AND source_site IS NOT NULL AND source_site <> ''
      AND starts_with(source_url, 'http')
)
SELECT source_url, min(scraped_at) AS first_seen_at, max(scraped_at) AS last_seen_at, count(*) AS sightings,
       max(scraped_at) >= (SELECT max(scraped_at) FROM a) - INTERVAL 7 DAY AS is_active
FROM a
GROUP BY source_url
