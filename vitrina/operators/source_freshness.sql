-- Age of the newest bronze sighting at 2024-03-22 UTC.
WITH m AS (SELECT max(scraped_at) AS max_scraped_at FROM bronze_listings),
a AS (SELECT max_scraped_at, epoch(TIMESTAMPTZ '2024-03-22 00:00:00+00' - max_scraped_at) / 3600.0 AS age_hours FROM m)
SELECT max_scraped_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 30 THEN 'warn' ELSE 'pass' END AS status
FROM a
