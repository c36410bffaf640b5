-- Adverts whose latest price change is a cut of at least 10 percent.
WITH t AS (
    SELECT id, source_url, scraped_at,
           TRY_CAST(trim(CASE WHEN json_extract_string(raw_data, '$.price_usd') IS NULL
                               OR trim(json_extract_string(raw_data, '$.price_usd')) = ''
                              THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE json_extract_string(raw_data, '$.price_usd') END) AS DECIMAL(10,2)) AS price
    FROM bronze_listings
), s AS (
    SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS n
    FROM t WINDOW w AS (PARTITION BY source_url ORDER BY scraped_at, id)
), ch AS (
    SELECT source_url, md5(source_url) AS h, scraped_at AS recorded_at, price AS price_usd,
           (price - prev)::DECIMAL(10,2) AS change_amount,
           round((price - prev) * 100 / nullif(prev, 0), 2)::DECIMAL(12,2) AS change_pct
    FROM s WHERE n > 1 AND price IS DISTINCT FROM prev
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS listing_id,
       source_url, recorded_at, price_usd, change_amount, change_pct
FROM ch
QUALIFY row_number() OVER (PARTITION BY h ORDER BY recorded_at DESC) = 1 AND change_pct <= -10
