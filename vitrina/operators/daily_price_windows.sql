-- Per UTC day and site: accepted items in arrival order, minus those scraped
-- more than 48 hours before the newest earlier arrival; sightings, priced
-- rows and their mean parsed price.
WITH a AS (
    SELECT ingest_seq, source_site, scraped_at, regexp_replace(price_raw, '[^0-9.,]', '', 'g') AS s
    FROM raw_items
    WHERE source_url IS NOT NULL AND source_url <> ''
      AND source_site IS NOT NULL AND source_site <> ''
      AND starts_with(source_url, 'http')
), b AS (
    SELECT *,
           CASE WHEN strpos(s, ',') > 0 AND strpos(s, '.') > 0 THEN
                     CASE WHEN strpos(s, ',') < strpos(s, '.') THEN replace(s, ',', '')
                          ELSE replace(replace(s, '.', ''), ',', '.') END
                WHEN strpos(s, ',') > 0 THEN
                     CASE WHEN length(string_split(s, ',')[-1]) = 3 THEN replace(s, ',', '') ELSE replace(s, ',', '.') END
                ELSE s END AS n
    FROM a
), c AS (
    SELECT ingest_seq, source_site, scraped_at,
           CASE WHEN TRY_CAST(nullif(n, '') AS DOUBLE) BETWEEN 500 AND 500000
                THEN round_even(TRY_CAST(nullif(n, '') AS DOUBLE), 2) END AS price,
           max(scraped_at) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM b
)
SELECT date_trunc('day', scraped_at) AS window_start, source_site,
       count(*) AS sightings, count(price) AS priced, avg(price) AS avg_price
FROM c
WHERE newest_before IS NULL OR scraped_at >= newest_before - INTERVAL 48 HOUR
GROUP BY ALL
