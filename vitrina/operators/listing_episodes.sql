-- Sighting episodes per advert, split at gaps of more than 7 days.
WITH s AS (
    SELECT source_url, scraped_at,
           CASE WHEN lag(scraped_at) OVER w IS NULL OR scraped_at - lag(scraped_at) OVER w > INTERVAL 7 DAYS THEN 1 ELSE 0 END AS start
    FROM bronze_listings WINDOW w AS (PARTITION BY source_url ORDER BY scraped_at, id)
), e AS (
    SELECT *, sum(start) OVER (PARTITION BY source_url ORDER BY scraped_at ROWS UNBOUNDED PRECEDING) AS episode_no FROM s
)
SELECT source_url, episode_no::INTEGER AS episode_no, min(scraped_at) AS started_at, max(scraped_at) AS ended_at,
       count(*) AS sightings
FROM e GROUP BY ALL
