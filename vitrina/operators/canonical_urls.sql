-- Browsable advert URL and numeric id of each marketplace detail page.
WITH p AS (
    SELECT request_url, fetched_at, final_url,
           list_filter(string_split(regexp_replace(split_part(split_part(request_url, '#', 1), '?', 1), '^[a-zA-Z][^:/]*://[^/]*', ''), '/')[2:],
                       lambda s: regexp_full_match(s, '[0-9]+'))[1] AS ad
    FROM listing_pages WHERE kind = 'detail' AND source_site = 'mercadoauto'
)
SELECT request_url, fetched_at, TRY_CAST(ad AS BIGINT) AS ad_id,
       CASE WHEN final_url IS NULL OR regexp_full_match(final_url, '[A-Za-z]+://[^/?#]+/*') THEN request_url
            WHEN instr(final_url, '/item/') = 0 THEN final_url
            WHEN instr(request_url, '/item/') = 0 THEN split_part(request_url, '?', 1)
            ELSE coalesce(regexp_extract(request_url, '^[a-zA-Z][^:/]*://[^/?#]+') || '/autos-usados/' || TRY_CAST(ad AS BIGINT), final_url)
       END AS source_url
FROM p
