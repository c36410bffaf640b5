-- Every silver row after taking mileage and city from the latest page title of
-- marketplace adverts whose URL lacks '/item/'; changed rows are stamped
-- 2024-04-01.
WITH p AS (
    SELECT request_url, fetched_at,
           coalesce(nullif(regexp_extract(html, 'property="og:title"\s+content="([^"]+)"', 1), ''),
                    nullif(regexp_extract(html, 'content="([^"]+)"\s+property="og:title"', 1), '')) AS og_title
    FROM listing_pages WHERE kind = 'detail'
), f AS (
    SELECT request_url,
           CASE WHEN round_even(TRY_CAST(replace(km_text, ',', '') AS DOUBLE), 0) <= 500000
                THEN round_even(TRY_CAST(replace(km_text, ',', '') AS DOUBLE), 0)::INTEGER END AS page_km,
           nullif(trim(regexp_extract(og_title, ' en ([^|]+)', 1)), '') AS page_city
    FROM (SELECT *, nullif(regexp_extract(og_title, '(?i)([0-9][0-9,.]*)\s*km', 1), '') AS km_text FROM p)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC) = 1
), j AS (
    SELECT s.listing_id, s.mileage_km AS old_km, s.location_city AS old_city, s.updated_at,
           coalesce(f.page_km, s.mileage_km) AS new_km,
           coalesce(f.page_city, s.location_city) AS new_city
    FROM silver_listings s
    LEFT JOIN f ON s.source_url = f.request_url
               AND s.source_site = 'mercadoauto' AND NOT contains(s.source_url, '/item/')
)
SELECT listing_id, new_km AS mileage_km, new_city AS location_city,
       CASE WHEN new_km IS DISTINCT FROM old_km OR new_city IS DISTINCT FROM old_city
            THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM j
