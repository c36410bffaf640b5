-- Adverts gone within 30 days by price signal, comparing each with every other advert online when it appeared.
WITH a AS (SELECT * FROM silver_listings WHERE brand IS NOT NULL AND year IS NOT NULL AND price_usd BETWEEN 500 AND 500000),
m AS (
    SELECT x.listing_id, any_value(x.brand) AS brand, any_value(x.price_usd)::DOUBLE AS price, avg(y.price_usd) AS mean,
           any_value(NOT x.is_active AND x.last_seen_at <= x.first_seen_at + INTERVAL 30 DAY) AS gone
    FROM a x LEFT JOIN a y ON x.brand = y.brand AND x.model = y.model AND x.year = y.year AND x.listing_id <> y.listing_id
                          AND x.first_seen_at BETWEEN y.first_seen_at AND y.last_seen_at
    WHERE x.first_seen_at < TIMESTAMP '2024-02-10' GROUP BY x.listing_id
)
SELECT brand, CASE WHEN mean IS NULL THEN NULL WHEN price > 1.10 * mean THEN 'SOBRE_MERCADO'
                   WHEN price < 0.90 * mean THEN 'BAJO_MERCADO' ELSE 'EN_MERCADO' END AS pricing_signal,
       count(*) AS adverts, count(*) FILTER (gone) AS gone_30d, round(100 * gone_30d / adverts, 1)::DECIMAL(5,1) AS gone_30d_pct
FROM m GROUP BY ALL
