-- Advert links on index pages whose numeric id was not scraped from the same
-- site after 2024-03-19 00:00 UTC (two days before the crawl instant).
WITH h AS (
    SELECT source_site, request_url,
           unnest(regexp_extract_all(html, '(?is)<a\b[^>]*?\bhref\s*=\s*["'']([^"'']*)["'']', 1)) AS href
    FROM listing_pages
    WHERE kind = 'index' AND (source_site <> 'mercadoauto' OR status = 200)
), l AS (
    SELECT source_site, request_url,
           CASE WHEN source_site = 'mercadoauto'
                     THEN nullif(regexp_extract(href, '^((?:[A-Za-z]+://[^/]+)?/autos-(?:usados|nuevos)/[^"''<\s?#]+/[0-9]+)', 1), '')
                WHEN source_site = 'motorfila' AND regexp_matches(href, '/(cars|premiums)/') AND regexp_matches(href, '/[0-9]+$') THEN href
                WHEN source_site = 'autolote' AND regexp_matches(href, '[?&]placa=[^&#]+') THEN href
                WHEN source_site = 'ruedaspot' AND regexp_matches(href, '^(?:[A-Za-z]+://[^/]+)?/listings/') THEN href
           END AS link
    FROM h
), links AS (
    SELECT DISTINCT source_site,
           CASE WHEN regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN link
                WHEN starts_with(link, '/') THEN regexp_extract(request_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || link
                ELSE regexp_extract(request_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || '/' || link END AS url
    FROM l WHERE link IS NOT NULL
), ids AS (
    SELECT source_site, url,
           TRY_CAST(nullif(regexp_extract(url, '/([0-9]+)(?:[/?#].*)?$', 1), '') AS BIGINT) AS ad_id
    FROM links
), recent AS (
    SELECT DISTINCT source_site,
           TRY_CAST(nullif(regexp_extract(source_url, '/([0-9]+)(?:[/?#].*)?$', 1), '') AS BIGINT) AS ad_id
    FROM bronze_listings
    WHERE scraped_at > TIMESTAMPTZ '2024-03-19 00:00:00+00'
)
SELECT DISTINCT i.source_site, i.url, i.ad_id
FROM ids i
WHERE i.ad_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM recent r WHERE r.source_site = i.source_site AND r.ad_id = i.ad_id)
