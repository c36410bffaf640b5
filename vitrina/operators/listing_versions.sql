-- Versions of every advert: runs of sightings with equal values and no gap over seven days.
WITH t AS (
    SELECT id, source_url, scraped_at, nullif(trim(raw_data->>'brand'), '') AS brand, nullif(trim(raw_data->>'model'), '') AS model,
           TRY_CAST(trim(raw_data->>'year') AS INT) AS year,
           TRY_CAST(trim(CASE WHEN coalesce(trim(raw_data->>'price_usd'), '') = '' THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE raw_data->>'price_usd' END) AS DECIMAL(10,2)) AS price_usd,
           TRY_CAST(trim(raw_data->>'mileage_km') AS INT) AS mileage_km,
           nullif(trim(coalesce(raw_data->>'seller_name', json_extract_string(raw_data, '$.extra_data.json_ld.offers.seller.name'))), '') AS seller_name
    FROM bronze_listings
), s AS (
    SELECT *, CASE WHEN lag(scraped_at) OVER w >= scraped_at - INTERVAL 7 DAY
                    AND lag((brand, model, year, price_usd, mileage_km, seller_name)::VARCHAR) OVER w
                        = (brand, model, year, price_usd, mileage_km, seller_name)::VARCHAR THEN 0 ELSE 1 END AS starts
    FROM t WINDOW w AS (PARTITION BY source_url ORDER BY scraped_at, id)
), v AS (
    SELECT *, sum(starts) OVER (PARTITION BY source_url ORDER BY scraped_at, id ROWS UNBOUNDED PRECEDING) AS version_no FROM s
), g AS (
    SELECT source_url, version_no::INT AS version_no, brand, model, year, price_usd, mileage_km, seller_name,
           min(scraped_at) AS valid_from, max(scraped_at) + INTERVAL 7 DAY AS lapses, count(*) AS sightings FROM v GROUP BY ALL
)
SELECT * EXCLUDE lapses, CASE WHEN lead(valid_from) OVER w IS NOT NULL THEN least(lead(valid_from) OVER w, lapses)
                              WHEN lapses < TIMESTAMP '2024-03-22' THEN lapses END AS valid_to
FROM g WINDOW w AS (PARTITION BY source_url ORDER BY version_no)
