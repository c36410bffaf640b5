-- Mileage, city and dead flag from each detail page's og:title.
WITH p AS (
    SELECT request_url, fetched_at, final_url,
           coalesce(nullif(regexp_extract(html, 'property="og:title"\s+content="([^"]+)"', 1), ''),
                    nullif(regexp_extract(html, 'content="([^"]+)"\s+property="og:title"', 1), '')) AS og_title
    FROM listing_pages WHERE kind = 'detail'
), k AS (
    SELECT *, nullif(regexp_extract(og_title, '(?i)([0-9][0-9,.]*)\s*km', 1), '') AS km_text FROM p
)
SELECT request_url, fetched_at, og_title, km_text,
       CASE WHEN round_even(TRY_CAST(replace(km_text, ',', '') AS DOUBLE), 0) <= 500000
            THEN round_even(TRY_CAST(replace(km_text, ',', '') AS DOUBLE), 0)::INTEGER END AS km,
       nullif(trim(regexp_extract(og_title, ' en ([^|]+)', 1)), '') AS city,
       coalesce(regexp_matches(final_url, '^[A-Za-z]+://[^/?#]+/*$'), false) AS is_dead
FROM k
