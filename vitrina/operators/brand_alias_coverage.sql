-- Raw brand spellings no alias matches, by frequency.
WITH k AS (
    SELECT lower(regexp_replace(brand_raw, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS brand_key, brand_raw FROM raw_items
)
SELECT brand_key, count(*) AS sightings, min(brand_raw COLLATE "binary") AS example_raw
FROM k
WHERE brand_key IS NOT NULL AND brand_key <> ''
  AND brand_key NOT IN (SELECT lower(trim(raw_value)) FROM brand_aliases WHERE raw_value IS NOT NULL)
GROUP BY brand_key
