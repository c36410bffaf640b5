-- Four-digit model year from raw year text, as of 2024-04-01.
WITH a AS (
    SELECT ingest_seq,
           TRY_CAST(nullif(regexp_extract(year_raw, '[0-9]{4}', 0), '') AS INTEGER) AS y4,
           TRY_CAST(nullif(regexp_extract(year_raw, '\b[0-9]{2}\b', 0), '') AS INTEGER) AS y2
    FROM raw_items
)
SELECT ingest_seq,
       (CASE WHEN y4 BETWEEN 1990 AND 2025 THEN y4 WHEN y2 BETWEEN 0 AND 30 THEN 2000 + y2 END)::INTEGER AS year
FROM a
