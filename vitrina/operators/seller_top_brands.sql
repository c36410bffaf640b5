-- The three most frequent brands of each seller across sites.
WITH c AS (
    SELECT seller_name, brand, count(*) AS n
    FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL
      AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND seller_name IS NOT NULL AND brand IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY seller_name ORDER BY n DESC, brand COLLATE "binary") AS rn FROM c
)
SELECT seller_name, string_agg(brand, ', ' ORDER BY rn) AS top_marcas FROM r WHERE rn <= 3 GROUP BY seller_name
