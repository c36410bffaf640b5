-- Rejected items per site (as found) and reason, with their share of the site's rows.
WITH t AS (
    SELECT source_site,
           CASE WHEN source_url IS NULL OR source_url = '' THEN 'missing_url'
                WHEN source_site IS NULL OR source_site = '' THEN 'missing_site'
                WHEN NOT starts_with(source_url, 'http') THEN 'bad_url' END AS reject_reason
    FROM raw_items
), g AS (SELECT source_site, reject_reason, count(*) AS n FROM t GROUP BY ALL)
SELECT source_site, reject_reason, n AS rejected,
       round(100.0 * n / sum(n) OVER (PARTITION BY source_site), 2) AS share_pct
FROM g
QUALIFY reject_reason IS NOT NULL
