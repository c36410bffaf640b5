-- Per (brand, model, year) statistics of live, priced listings at 2024-03-11 UTC.
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL
      AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND price_usd BETWEEN 500 AND 500000
      AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
)
SELECT brand, model, year,
       count(*) AS total_listings,
       count(DISTINCT source_site) AS sites_count,
       round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS avg_price,
       round(quantile_cont(price_usd::DOUBLE, 0.5), 0)::DECIMAL(12,0) AS median_price,
       min(price_usd) AS min_price,
       max(price_usd) AS max_price,
       round(stddev_samp(price_usd::DOUBLE), 0)::DECIMAL(12,0) AS price_std_dev,
       CASE WHEN avg(price_usd::DOUBLE) > 0
            THEN round(100 * stddev_samp(price_usd::DOUBLE) / avg(price_usd::DOUBLE), 1) END::DECIMAL(6,1) AS price_cv_pct,
       round(avg(days_on_market::DOUBLE), 1)::DECIMAL(7,1) AS avg_days_on_market,
       round(quantile_cont(days_on_market::DOUBLE, 0.5), 1)::DECIMAL(7,1) AS median_days_market,
       min(first_seen_at) AS data_from,
       max(last_seen_at) AS data_to
FROM live
GROUP BY brand, model, year
HAVING count(*) >= 2
