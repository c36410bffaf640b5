-- Stored mileage and city of each marketplace listing beside the figures in
-- the og:title of its most recently fetched page (left join: no page is DIFF).
WITH p AS (
    SELECT request_url, fetched_at,
           coalesce(nullif(regexp_extract(html, 'property="og:title"\s+content="([^"]+)"', 1), ''),
                    nullif(regexp_extract(html, 'content="([^"]+)"\s+property="og:title"', 1), '')) AS og_title
    FROM listing_pages WHERE kind = 'detail'
), k AS (
    SELECT request_url, fetched_at, og_title,
           nullif(regexp_extract(og_title, '(?i)([0-9][0-9,.]*)\s*km', 1), '') AS km_text
    FROM p
), f AS (
    SELECT request_url,
           replace(km_text, ',', '') AS page_km_text,
           CASE WHEN round_even(TRY_CAST(replace(km_text, ',', '') AS DOUBLE), 0) <= 500000
                THEN round_even(TRY_CAST(replace(km_text, ',', '') AS DOUBLE), 0)::INTEGER END AS page_km,
           nullif(trim(regexp_extract(og_title, ' en ([^|]+)', 1)), '') AS page_city
    FROM k
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC) = 1
)
SELECT s.listing_id, s.mileage_km, f.page_km_text, s.location_city, f.page_city,
       CASE WHEN contains(f.page_km_text, CAST(s.mileage_km AS VARCHAR)) THEN 'OK' ELSE 'DIFF' END AS verdict,
       coalesce(s.mileage_km = f.page_km, false) AS exact_match
FROM silver_listings s LEFT JOIN f ON s.source_url = f.request_url
WHERE s.source_site = 'mercadoauto'
