-- The eight bronze and run-table data tests.
WITH r AS (
    SELECT 'not_null_bronze_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS failures FROM bronze_listings
    UNION ALL SELECT 'not_null_bronze_source_site', count(*) FILTER (WHERE source_site IS NULL) FROM bronze_listings
    UNION ALL SELECT 'not_null_bronze_source_url', count(*) FILTER (WHERE source_url IS NULL) FROM bronze_listings
    UNION ALL SELECT 'not_null_bronze_raw_data', count(*) FILTER (WHERE raw_data IS NULL) FROM bronze_listings
    UNION ALL SELECT 'not_null_bronze_scraped_at', count(*) FILTER (WHERE scraped_at IS NULL) FROM bronze_listings
    UNION ALL SELECT 'not_null_scrape_runs_id', count(*) FILTER (WHERE id IS NULL) FROM scrape_runs
    UNION ALL SELECT 'unique_bronze_id', count(*) FROM (SELECT id FROM bronze_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'unique_scrape_runs_id', count(*) FROM (SELECT id FROM scrape_runs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
)
SELECT rule, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
