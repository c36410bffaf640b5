-- Daily statistics per segment and site, by Panama date of the last sighting.
SELECT (last_seen_at AT TIME ZONE 'America/Panama')::DATE AS fecha, brand, model, year, source_site,
       count(*) AS listings_count,
       round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS avg_price,
       round(quantile_cont(price_usd::DOUBLE, 0.5), 0)::DECIMAL(12,0) AS median_price,
       min(price_usd) AS min_price, max(price_usd) AS max_price,
       round(avg(mileage_km::DOUBLE), 0)::DECIMAL(12,0) AS avg_mileage_km
FROM silver_listings
WHERE price_usd BETWEEN 500 AND 500000 AND year BETWEEN 1995 AND 2025
  AND brand IS NOT NULL AND model IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
