-- Failures of each data test over all rows landed by the end of each day, tested anew for every day.
WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2024-04-21', INTERVAL 1 DAY))::DATE AS day),
s AS (SELECT day, t.* FROM days JOIN april_sightings t ON t.scrape_date <= day),
r AS (SELECT day, t.* FROM days JOIN april_runs t ON t.started_at::DATE <= day),
repeated AS (
    SELECT day, 'unique_april_sightings_id' AS rule FROM s WHERE id IS NOT NULL GROUP BY day, id HAVING count(*) > 1
    UNION ALL SELECT day, 'unique_april_runs_id' FROM r WHERE id IS NOT NULL GROUP BY day, id HAVING count(*) > 1
    UNION ALL SELECT day, 'unique_april_sightings_source_url_scrape_date' FROM s
              WHERE source_url IS NOT NULL AND scrape_date IS NOT NULL GROUP BY day, source_url, scrape_date HAVING count(*) > 1
), missing AS (
    SELECT day, unnest(['id', 'source_site', 'source_url', 'raw_data', 'scraped_at']) AS c,
           unnest([id IS NULL, source_site IS NULL, source_url IS NULL, raw_data IS NULL, scraped_at IS NULL]) AS gone FROM s
), failing AS (
    SELECT day, rule FROM repeated
    UNION ALL SELECT day, 'not_null_april_sightings_' || c FROM missing WHERE gone
    UNION ALL SELECT day, 'not_null_april_runs_id' FROM r WHERE id IS NULL
), rules AS (
    SELECT unnest(['not_null_april_sightings_id', 'not_null_april_sightings_source_site', 'not_null_april_sightings_source_url',
                   'not_null_april_sightings_raw_data', 'not_null_april_sightings_scraped_at', 'not_null_april_runs_id',
                   'unique_april_sightings_id', 'unique_april_runs_id', 'unique_april_sightings_source_url_scrape_date']) AS rule
), totals AS (
    SELECT d.day, u.rule, count(f.rule) AS failures
    FROM days d CROSS JOIN rules u LEFT JOIN failing f ON f.day = d.day AND f.rule = u.rule GROUP BY ALL
)
SELECT day, rule, failures, failures - coalesce(lag(failures) OVER (PARTITION BY rule ORDER BY day), 0) AS new_failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM totals
