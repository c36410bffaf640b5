-- Distinct absolute advert links of each index page, by site layout.
WITH h AS (
    SELECT source_site, request_url,
           unnest(regexp_extract_all(html, '(?is)<a\b[^>]*?\bhref\s*=\s*["'']([^"'']*)["'']', 1)) AS href
    FROM listing_pages
    WHERE kind = 'index' AND (source_site <> 'mercadoauto' OR status = 200)
), l AS (
    SELECT request_url,
           CASE WHEN source_site = 'mercadoauto'
                     THEN nullif(regexp_extract(href, '^((?:[A-Za-z]+://[^/]+)?/autos-(?:usados|nuevos)/[^"''<\s?#]+/[0-9]+)', 1), '')
                WHEN source_site = 'motorfila' AND regexp_matches(href, '/(cars|premiums)/') AND regexp_matches(href, '/[0-9]+$') THEN href
                WHEN source_site = 'autolote' AND regexp_matches(href, '[?&]placa=[^&#]+') THEN href
                WHEN source_site = 'ruedaspot' AND regexp_matches(href, '^(?:[A-Za-z]+://[^/]+)?/listings/') THEN href
           END AS link
    FROM h
)
SELECT DISTINCT request_url,
       CASE WHEN regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN link
            WHEN starts_with(link, '/') THEN regexp_extract(request_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || link
            ELSE regexp_extract(request_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || '/' || link END AS url
FROM l WHERE link IS NOT NULL
