-- Dollar price from raw price text.
WITH a AS (SELECT ingest_seq, regexp_replace(price_raw, '[^0-9.,]', '', 'g') AS s FROM raw_items),
b AS (
    SELECT ingest_seq,
           CASE WHEN strpos(s, ',') > 0 AND strpos(s, '.') > 0 THEN
                     CASE WHEN strpos(s, ',') < strpos(s, '.') THEN replace(s, ',', '')
                          ELSE replace(replace(s, '.', ''), ',', '.') END
                WHEN strpos(s, ',') > 0 THEN
                     CASE WHEN length(string_split(s, ',')[-1]) = 3 THEN replace(s, ',', '') ELSE replace(s, ',', '.') END
                ELSE s END AS n
    FROM a
), c AS (SELECT ingest_seq, TRY_CAST(nullif(n, '') AS DOUBLE) AS v FROM b)
SELECT ingest_seq, CASE WHEN v BETWEEN 500 AND 500000 THEN round_even(v, 2) END AS price_usd FROM c
