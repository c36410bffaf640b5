-- Active listings with implausible mileage, beside what their latest page states.
WITH p AS (
    SELECT request_url, fetched_at,
           nullif(regexp_extract(coalesce(nullif(regexp_extract(html, 'property="og:title"\s+content="([^"]+)"', 1), ''),
                                          nullif(regexp_extract(html, 'content="([^"]+)"\s+property="og:title"', 1), '')),
                                 '(?i)([0-9][0-9,.]*)\s*km', 1), '') AS km_text
    FROM april_pages WHERE kind = 'detail'
), latest AS (
    SELECT *, round_even(TRY_CAST(replace(km_text, ',', '') AS DOUBLE), 0) AS km FROM p WHERE km_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC, km_text) = 1
)
SELECT listing_id, source_url, year, mileage_km, km_text AS page_km_text, CASE WHEN km <= 500000 THEN km::INT END AS page_km
FROM april_listings LEFT JOIN latest ON request_url = source_url
WHERE is_active AND (mileage_km > 500000 OR mileage_km > 60000 * greatest(2024 - year, CASE WHEN year IS NOT NULL THEN 1 END))
