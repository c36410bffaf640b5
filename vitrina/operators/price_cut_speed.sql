-- Per site: adverts in the bronze history, adverts cut at least once and their
-- share, median whole days from first sighting to first cut, and mean size of
-- the first cut in percent.
WITH t AS (
    SELECT id, source_site, source_url, scraped_at,
           TRY_CAST(trim(CASE WHEN json_extract_string(raw_data, '$.price_usd') IS NULL
                               OR trim(json_extract_string(raw_data, '$.price_usd')) = ''
                              THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE json_extract_string(raw_data, '$.price_usd') END) AS DECIMAL(10,2)) AS price
    FROM bronze_listings
), s AS (
    SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS n
    FROM t WINDOW w AS (PARTITION BY source_url ORDER BY scraped_at, id)
), cuts AS (
    SELECT source_url, scraped_at AS cut_at, round((price - prev) * 100 / nullif(prev, 0), 2)::DECIMAL(12,2) AS pct
    FROM s
    WHERE n > 1 AND price IS DISTINCT FROM prev AND price - prev < 0
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY scraped_at) = 1
), adverts AS (
    SELECT source_url, arg_min(source_site, (scraped_at, id)) AS source_site, min(scraped_at) AS first_seen
    FROM t GROUP BY source_url
), r AS (
    SELECT a.source_site, c.source_url IS NOT NULL AS was_cut, c.pct,
           trunc((epoch_us(c.cut_at) - epoch_us(a.first_seen)) / 86400000000) AS days
    FROM adverts a LEFT JOIN cuts c USING (source_url)
)
SELECT source_site, count(*) AS adverts, count(*) FILTER (WHERE was_cut) AS cut_adverts,
       round(count(*) FILTER (WHERE was_cut)::DOUBLE * 100 / count(*), 1) AS cut_share_pct,
       round(quantile_cont(days, 0.5), 1) AS median_days_to_first_cut,
       round(avg(pct), 2)::DECIMAL(12,2) AS avg_first_cut_pct
FROM r
GROUP BY source_site
