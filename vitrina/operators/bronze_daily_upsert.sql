-- Bronze merged per (URL, UTC day): the row with the smallest id keeps its
-- identity columns, the row with the largest id gives payload and time (taken
-- whole as structs, so null values of those rows are kept).
WITH g AS (
    SELECT source_url, (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date,
           arg_min({'id': id, 'site': source_site, 'run': scrape_run_id, 'version': spider_version,
                    'status': http_status}, id) AS first_row,
           arg_max({'raw': raw_data, 'at': scraped_at}, id) AS last_row
    FROM bronze_listings
    GROUP BY source_url, (scraped_at AT TIME ZONE 'UTC')::DATE
)
SELECT first_row.id AS id, first_row.site AS source_site, source_url,
       last_row.raw AS raw_data, last_row.at AS scraped_at,
       first_row.run AS scrape_run_id, first_row.version AS spider_version,
       first_row.status AS http_status, scrape_date
FROM g
