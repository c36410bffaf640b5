-- Final state of the bronze stream: per advert URL and UTC day of accepted
-- items, the time of the last arrival, run id and spider version of the first,
-- the arrival bounds and the number of sightings.
WITH g AS (
    SELECT source_url,
           CAST(scraped_at AS DATE) AS scrape_date,
           arg_max(scraped_at, ingest_seq) AS scraped_at,
           -- a struct keeps the first arrival's values even when they are null
           arg_min({'run': scrape_run_id, 'version': spider_version}, ingest_seq) AS first_item,
           min(ingest_seq) AS first_seq,
           max(ingest_seq) AS last_seq,
           count(*) AS sightings
    FROM raw_items
    WHERE source_url IS NOT NULL AND source_url <> ''
      AND source_site IS NOT NULL AND source_site <> ''
      AND starts_with(source_url, 'http')
    GROUP BY source_url, CAST(scraped_at AS DATE)
)
SELECT source_url, scrape_date, scraped_at, first_item.run AS scrape_run_id, first_item.version AS spider_version,
       first_seq, last_seq, sightings
FROM g
