-- Whole kilometres from raw mileage text.
WITH a AS (
    SELECT ingest_seq,
           regexp_extract(mileage_raw, '(?i)([0-9][,.0-9]*)[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*km', 1) AS near_km,
           regexp_extract(mileage_raw, '[0-9,.]+', 0) AS any_number
    FROM raw_items
), b AS (
    SELECT ingest_seq,
           TRY_CAST(nullif(regexp_replace(CASE WHEN near_km <> '' THEN near_km ELSE any_number END, '[,.]', '', 'g'), '') AS BIGINT) AS v
    FROM a
)
SELECT ingest_seq, CASE WHEN v BETWEEN 0 AND 1000000 THEN v::INTEGER END AS mileage_km FROM b
