-- Probe status per site and probe time.
SELECT source_site, checked_at,
       CASE WHEN bool_or(coalesce(exit_code = 0 AND length(body) > 100, false)) THEN 'ok' ELSE 'error' END AS status
FROM site_probes GROUP BY ALL
