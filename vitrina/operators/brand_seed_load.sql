-- One target per lower-cased, trimmed alias spelling.
SELECT lower(trim(raw_value)) AS alias_key, min(normalized) AS normalized
FROM brand_aliases
WHERE trim(raw_value) <> '' AND trim(normalized) <> ''
GROUP BY 1
