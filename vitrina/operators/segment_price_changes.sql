-- Price change frequency and size per brand of each advert's latest bronze row.
WITH t AS (
    SELECT id, source_url, scraped_at, nullif(trim(raw_data->>'brand'), '') AS brand,
           TRY_CAST(trim(CASE WHEN json_extract_string(raw_data, '$.price_usd') IS NULL
                               OR trim(json_extract_string(raw_data, '$.price_usd')) = ''
                              THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE json_extract_string(raw_data, '$.price_usd') END) AS DECIMAL(10,2)) AS price
    FROM bronze_listings
), s AS (
    SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS n
    FROM t WINDOW w AS (PARTITION BY source_url ORDER BY scraped_at, id)
), ch AS (
    SELECT source_url, md5(source_url) AS lid, price - prev AS amount,
           round((price - prev) * 100 / nullif(prev, 0), 2) AS pct
    FROM s WHERE n > 1 AND price IS DISTINCT FROM prev
), b AS (
    -- the brand of the latest row, null included (a struct is never null)
    SELECT source_url, arg_max({'brand': brand}, (scraped_at, id)).brand AS brand FROM t GROUP BY source_url
)
SELECT b.brand, count(*) AS changes, count(DISTINCT lid) AS listings_changed,
       count(*) FILTER (WHERE amount < 0) AS cuts, round(avg(pct), 2)::DECIMAL(12,2) AS avg_change_pct
FROM ch LEFT JOIN b USING (source_url)
GROUP BY b.brand
