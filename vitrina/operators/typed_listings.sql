-- Typed listing fields read from each bronze payload.
WITH p AS (
    SELECT id, source_url, scraped_at, raw_data AS j,
           json_extract_string(raw_data, '$.price_usd') AS price_text,
           json_extract_string(raw_data, '$.extra_data.json_ld.offers.price') AS offer_price,
           json_extract_string(raw_data, '$.extra_data.json_ld.offers.seller.name') AS offer_seller
    FROM bronze_listings
)
SELECT id, source_url, scraped_at,
       nullif(trim(j->>'brand'), '') AS brand,
       nullif(trim(j->>'model'), '') AS model,
       TRY_CAST(trim(j->>'year') AS INTEGER) AS year,
       TRY_CAST(trim(CASE WHEN price_text IS NULL OR trim(price_text) = '' THEN offer_price ELSE price_text END) AS DECIMAL(10,2)) AS price_usd,
       TRY_CAST(trim(j->>'mileage_km') AS INTEGER) AS mileage_km,
       nullif(trim(j->>'transmission'), '') AS transmission,
       nullif(trim(j->>'body_type'), '') AS body_type,
       nullif(trim(j->>'fuel_type'), '') AS fuel_type,
       nullif(trim(j->>'color'), '') AS color,
       TRY_CAST(trim(j->>'doors') AS INTEGER) AS doors,
       nullif(trim(j->>'condition'), '') AS condition,
       nullif(trim(j->>'location_city'), '') AS location_city,
       nullif(trim(j->>'location_province'), '') AS location_province,
       nullif(trim(coalesce(j->>'seller_name', offer_seller)), '') AS seller_name,
       nullif(trim(j->>'title'), '') AS title,
       nullif(trim(j->>'description'), '') AS description,
       coalesce(j->>'dedup_hash', json_extract_string(j, '$.extra_data.dedup_hash')) AS dedup_hash
FROM p
