-- Canonical brand of each raw brand text, by the ordered cleansing aliases.
WITH
aliases(k, v, ord) AS (
    VALUES ('toyota', 'Toyota', 1), ('hyundai', 'Hyundai', 2), ('kia', 'Kia', 3), ('honda', 'Honda', 4),
           ('nissan', 'Nissan', 5), ('mitsubishi', 'Mitsubishi', 6), ('ford', 'Ford', 7),
           ('chevrolet', 'Chevrolet', 8), ('chevy', 'Chevrolet', 9), ('mazda', 'Mazda', 10),
           ('volkswagen', 'Volkswagen', 11), ('vw', 'Volkswagen', 12), ('bmw', 'BMW', 13),
           ('mercedes', 'Mercedes-Benz', 14), ('mercedes-benz', 'Mercedes-Benz', 15), ('audi', 'Audi', 16),
           ('jeep', 'Jeep', 17), ('ram', 'Ram', 18), ('dodge', 'Dodge', 19), ('subaru', 'Subaru', 20),
           ('suzuki', 'Suzuki', 21), ('isuzu', 'Isuzu', 22), ('lexus', 'Lexus', 23),
           ('land rover', 'Land Rover', 24), ('volvo', 'Volvo', 25), ('byd', 'BYD', 26),
           ('chery', 'Chery', 27), ('jac', 'JAC', 28)
), stripped AS (
    SELECT ingest_seq, regexp_replace(brand_raw, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS raw_s FROM raw_items
), keyed AS (
    SELECT ingest_seq, raw_s, lower(raw_s) AS v FROM stripped
), brands AS (
    SELECT ingest_seq,
           CASE WHEN v IS NULL OR v = '' THEN NULL
                ELSE coalesce(
                    (SELECT a.v FROM aliases a WHERE a.k = keyed.v),
                    (SELECT arg_min(a.v, a.ord) FROM aliases a WHERE contains(keyed.v, a.k) OR contains(a.k, keyed.v)),
                    array_to_string(list_transform(generate_series(1, length(raw_s)), lambda i:
                        CASE WHEN i = 1 OR NOT regexp_matches(substring(raw_s, i - 1, 1), '^\pL$')
                             THEN upper(substring(raw_s, i, 1)) ELSE lower(substring(raw_s, i, 1)) END), ''))
           END AS brand
    FROM keyed
)
SELECT ingest_seq, brand FROM brands
