-- Product-limit estimate of how long each brand's adverts stay online.
WITH steps AS (
    SELECT e.brand, e.days_on_market AS days, count(*) AS ended,
           (SELECT count(*) FROM silver_listings r WHERE r.brand IS NOT DISTINCT FROM e.brand AND r.days_on_market >= e.days_on_market) AS at_risk
    FROM silver_listings e WHERE NOT is_active GROUP BY ALL
)
SELECT a.brand, a.days, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS still_online
FROM steps a JOIN steps b ON a.brand IS NOT DISTINCT FROM b.brand AND b.days <= a.days GROUP BY ALL
