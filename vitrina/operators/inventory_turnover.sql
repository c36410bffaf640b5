-- Expired adverts per brand and site with time-on-market statistics.
SELECT brand, source_site, count(*) AS expired,
       round(avg(days_on_market::DOUBLE), 1)::DECIMAL(7,1) AS avg_days,
       round(quantile_cont(days_on_market::DOUBLE, 0.5), 1)::DECIMAL(7,1) AS median_days,
       round(100.0 * count(*) FILTER (WHERE days_on_market <= 7) / count(*), 1)::DECIMAL(5,1) AS share_within_7d_pct
FROM silver_listings WHERE NOT is_active GROUP BY ALL
