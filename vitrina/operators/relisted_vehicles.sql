-- Vehicles put up again after all their earlier adverts had ended, by comparing every pair of adverts.
WITH s AS (
    SELECT DISTINCT id, source_site, source_url, scraped_at, raw_data FROM april_sightings
), t AS (
    SELECT id, source_site, source_url, scraped_at,
           nullif(trim(coalesce(raw_data->>'seller_name', json_extract_string(raw_data, '$.extra_data.json_ld.offers.seller.name'))), '') AS seller_name,
           nullif(trim(raw_data->>'brand'), '') AS brand, nullif(trim(raw_data->>'model'), '') AS model,
           TRY_CAST(trim(raw_data->>'year') AS INT) AS year, TRY_CAST(trim(raw_data->>'mileage_km') AS INT) AS mileage_km,
           TRY_CAST(trim(CASE WHEN coalesce(trim(raw_data->>'price_usd'), '') = '' THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE raw_data->>'price_usd' END) AS DECIMAL(10,2)) AS price
    FROM s
), v AS (
    SELECT *, to_json([source_site, seller_name, lower(brand), lower(model), year::VARCHAR, mileage_km::VARCHAR])::VARCHAR AS vehicle FROM t
    WHERE brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND mileage_km <> 0
), adverts AS (
    SELECT vehicle, source_url, min(scraped_at) AS started, max(scraped_at) AS ended FROM v GROUP BY ALL
), relistings AS (
    SELECT a.vehicle, a.source_url FROM adverts a JOIN adverts b ON a.vehicle = b.vehicle AND b.started < a.started
    GROUP BY a.vehicle, a.source_url, a.started HAVING max(b.ended) < a.started
)
SELECT any_value(source_site) AS source_site, any_value(seller_name) AS seller_name, arg_max(brand, (scraped_at, id)) AS brand,
       arg_max(model, (scraped_at, id)) AS model, any_value(year) AS year, any_value(mileage_km) AS mileage_km,
       count(DISTINCT source_url) AS adverts, (SELECT count(*) FROM relistings r WHERE r.vehicle = v.vehicle) AS relistings,
       min(scraped_at) AS first_seen_at, max(scraped_at) AS last_seen_at,
       floor(epoch(max(scraped_at) - min(scraped_at)) / 86400)::INT AS days_on_market,
       arg_min(price, (scraped_at, id)) FILTER (price IS NOT NULL) AS first_price,
       arg_max(price, (scraped_at, id)) FILTER (price IS NOT NULL) AS last_price, arg_max(source_url, (scraped_at, id)) AS latest_url
FROM v WHERE vehicle IN (SELECT vehicle FROM relistings) GROUP BY vehicle
