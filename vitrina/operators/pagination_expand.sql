-- Index pages still to fetch: marketplace pages 2..n announced by the
-- totalPages of a category's first page, and page n + 1 after a spec-sheet
-- page n (n < 30) that lists at least one advert.
WITH idx AS (
    SELECT * FROM listing_pages WHERE kind = 'index'
), m AS (
    SELECT source_site, category,
           nullif(regexp_extract(request_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1), '') AS host,
           TRY_CAST(nullif(regexp_extract(html, 'totalPages[^0-9]+([0-9]+)', 1), '') AS INTEGER) AS n
    FROM idx WHERE source_site = 'mercadoauto' AND status = 200 AND page_no = 1
), mp AS (
    SELECT source_site, category, CAST(g.p AS INTEGER) AS page_no,
           host || '/' || category || '.' || CAST(g.p AS VARCHAR) AS url
    FROM m, LATERAL (SELECT unnest(range(2, m.n + 1)) AS p) g
    WHERE m.n >= 2
), sp AS (
    SELECT source_site, category, page_no + 1 AS page_no,
           regexp_extract(request_url, '^([^?#]*)', 1) || '?page=' || CAST(page_no + 1 AS VARCHAR) AS url
    FROM idx
    WHERE source_site = 'motorfila' AND page_no < 30
      AND len(list_filter(regexp_extract_all(html, '(?is)<a\b[^>]*?\bhref\s*=\s*["'']([^"'']*)["'']', 1),
                          lambda h: regexp_matches(h, '/(cars|premiums)/') AND regexp_matches(h, '/[0-9]+$'))) > 0
)
SELECT source_site, category, page_no, url FROM mp
UNION
SELECT source_site, category, page_no, url FROM sp
