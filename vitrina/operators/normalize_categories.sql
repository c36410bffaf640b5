-- Condition and transmission labels by ordered substring rules.
SELECT ingest_seq,
       CASE WHEN lower(condition) LIKE '%nuev%' THEN 'Nuevo'
            WHEN lower(condition) LIKE '%usad%' OR lower(condition) LIKE '%semi%' THEN 'Usado'
            ELSE condition END AS condition,
       CASE WHEN transmission IS NULL OR regexp_replace(transmission, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' THEN NULL
            WHEN lower(transmission) LIKE '%auto%' THEN 'Automatico'
            WHEN lower(transmission) LIKE '%manual%' THEN 'Manual'
            WHEN lower(transmission) LIKE '%cvt%' THEN 'CVT'
            ELSE transmission END AS transmission
FROM raw_items
