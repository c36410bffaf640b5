-- Alias target of each typed brand, else the brand capitalised per alphanumeric run.
WITH t AS (SELECT id, nullif(trim(raw_data->>'brand'), '') AS b FROM bronze_listings),
dim AS (SELECT lower(trim(raw_value)) AS k, min(normalized) AS target FROM brand_aliases GROUP BY 1)
SELECT t.id,
       coalesce(dim.target, CASE WHEN t.b IS NOT NULL THEN array_to_string(list_transform(generate_series(1, length(lower(trim(t.b)))), lambda i:
           CASE WHEN i = 1 OR NOT regexp_matches(substring(lower(trim(t.b)), i - 1, 1), '^[\pL\pN]$')
                THEN upper(substring(lower(trim(t.b)), i, 1)) ELSE substring(lower(trim(t.b)), i, 1) END), '') END) AS brand
FROM t LEFT JOIN dim ON lower(t.b) = dim.k
