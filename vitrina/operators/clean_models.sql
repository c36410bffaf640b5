-- Model text without label residue, capitalised per alphanumeric run; null becomes ''.
WITH t AS (SELECT id, nullif(trim(raw_data->>'model'), '') AS m FROM bronze_listings),
c AS (
    SELECT id, lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(m, ''),
        '(?is)\s*Km\s*:.*$', ''), '(?is)\s*:\s*A[ñÑnN]o\s*:.*$', ''), '(?is)\s*:\s*Transmisi[oóÓO]n\s*:.*$', ''))) AS v
    FROM t
)
SELECT id, coalesce(array_to_string(list_transform(generate_series(1, length(v)), lambda i:
           CASE WHEN i = 1 OR NOT regexp_matches(substring(v, i - 1, 1), '^[\pL\pN]$')
                THEN upper(substring(v, i, 1)) ELSE substring(v, i, 1) END), ''), '') AS model
FROM c
