-- Fingerprint of each cleaned item: SHA-256 of lower brand|model|year|price|mileage.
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
, price_s AS (SELECT ingest_seq, regexp_replace(price_raw, '[^0-9.,]', '', 'g') AS s FROM raw_items),
price_n AS (
    SELECT ingest_seq,
           TRY_CAST(nullif(CASE WHEN strpos(s, ',') > 0 AND strpos(s, '.') > 0 THEN
                     CASE WHEN strpos(s, ',') < strpos(s, '.') THEN replace(s, ',', '')
                          ELSE replace(replace(s, '.', ''), ',', '.') END
                WHEN strpos(s, ',') > 0 THEN
                     CASE WHEN length(string_split(s, ',')[-1]) = 3 THEN replace(s, ',', '') ELSE replace(s, ',', '.') END
                ELSE s END, '') AS DOUBLE) AS v
    FROM price_s
), fields AS (
    SELECT r.ingest_seq, b.brand,
           nullif(regexp_replace(r.model_raw, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS model,
           CASE WHEN TRY_CAST(nullif(regexp_extract(r.year_raw, '[0-9]{4}', 0), '') AS INTEGER) BETWEEN 1990 AND 2025
                THEN TRY_CAST(nullif(regexp_extract(r.year_raw, '[0-9]{4}', 0), '') AS INTEGER)
                WHEN TRY_CAST(nullif(regexp_extract(r.year_raw, '\b[0-9]{2}\b', 0), '') AS INTEGER) BETWEEN 0 AND 30
                THEN 2000 + TRY_CAST(nullif(regexp_extract(r.year_raw, '\b[0-9]{2}\b', 0), '') AS INTEGER) END AS year,
           CASE WHEN p.v BETWEEN 500 AND 500000 THEN round_even(p.v, 2) END AS price,
           TRY_CAST(nullif(regexp_replace(CASE WHEN regexp_extract(r.mileage_raw, '(?i)([0-9][,.0-9]*)[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*km', 1) <> ''
                                   THEN regexp_extract(r.mileage_raw, '(?i)([0-9][,.0-9]*)[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*km', 1)
                                   ELSE regexp_extract(r.mileage_raw, '[0-9,.]+', 0) END, '[,.]', '', 'g'), '') AS BIGINT) AS km
    FROM raw_items r JOIN brands b USING (ingest_seq) JOIN price_n p USING (ingest_seq)
)
SELECT ingest_seq,
       sha256(concat_ws('|',
           coalesce(regexp_replace(lower(brand), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''),
           coalesce(regexp_replace(lower(model), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''),
           coalesce(CASE WHEN year <> 0 THEN year::VARCHAR END, ''),
           coalesce(CASE WHEN price <> 0 THEN price::VARCHAR END, ''),
           coalesce(CASE WHEN km BETWEEN 1 AND 1000000 THEN km::VARCHAR END, ''))) AS dedup_hash
FROM fields
