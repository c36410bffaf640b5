-- Per crawl batch: successful sites, items, and whether to transform.
WITH c AS (
    SELECT batch_id, exit_code, log,
           TRY_CAST(nullif(regexp_extract(log, '''item_scraped_count'': ([0-9]+)', 1), '') AS BIGINT) AS items
    FROM run_logs
), m AS (
    SELECT batch_id, items,
           coalesce(exit_code <> 0, false)
             OR (coalesce(items, 0) = 0
                 AND coalesce(contains(log, 'Gave up retrying') OR contains(log, 'closespider_timeout')
                              OR contains(log, 'closespider_errorcount'), false)) AS failed
    FROM c
), g AS (
    SELECT batch_id, count(*) FILTER (WHERE NOT failed) AS ok,
           coalesce(sum(coalesce(items, 0)) FILTER (WHERE NOT failed), 0)::BIGINT AS total_items
    FROM m GROUP BY batch_id
)
SELECT batch_id, CASE WHEN total_items > 0 THEN ok ELSE 0 END::BIGINT AS spiders_ok, total_items,
       total_items > 0 AS run_transform
FROM g
