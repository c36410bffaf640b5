-- Share of non-empty key fields per site.
WITH f AS (
    SELECT source_site, count(*) AS n,
           count(*) FILTER (WHERE regexp_replace(brand, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS brand,
           count(*) FILTER (WHERE regexp_replace(model, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS model,
           count(year) AS year, count(price_usd) AS price_usd, count(mileage_km) AS mileage_km,
           count(*) FILTER (WHERE regexp_replace(transmission, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS transmission,
           count(*) FILTER (WHERE regexp_replace(seller_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS seller_name,
           count(*) FILTER (WHERE regexp_replace(location_city, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '') AS location_city
    FROM silver_listings GROUP BY source_site
)
SELECT source_site, field, filled, round(100.0 * filled / n, 2) AS filled_pct
FROM f UNPIVOT (filled FOR field IN (brand, model, year, price_usd, mileage_km, transmission, seller_name, location_city))
