-- Counters, duration and failure verdict per crawl log.
WITH c AS (
    SELECT batch_id, source_site, started_at, finished_at, exit_code, log,
           TRY_CAST(nullif(regexp_extract(log, '''item_scraped_count'': ([0-9]+)', 1), '') AS BIGINT) AS item_scraped_count,
           TRY_CAST(nullif(regexp_extract(log, '''response_error_count'': ([0-9]+)', 1), '') AS BIGINT) AS response_error_count,
           TRY_CAST(nullif(regexp_extract(log, '''downloader/request_count'': ([0-9]+)', 1), '') AS BIGINT) AS downloader_request_count
    FROM run_logs
)
SELECT batch_id, source_site, started_at, item_scraped_count, response_error_count, downloader_request_count,
       round(epoch(finished_at - started_at), 1) AS duration_s,
       coalesce(exit_code <> 0, false)
         OR (coalesce(item_scraped_count, 0) = 0
             AND coalesce(contains(log, 'Gave up retrying') OR contains(log, 'closespider_timeout')
                          OR contains(log, 'closespider_errorcount'), false)) AS failed
FROM c
