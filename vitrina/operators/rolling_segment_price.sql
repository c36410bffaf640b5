-- Seven-day sliding mean of bronze sighting prices per brand and UTC day.
WITH r AS (
    SELECT trim(raw_data->>'brand') AS brand, TRY_CAST(raw_data->>'price_usd' AS DOUBLE) AS price,
           (scraped_at AT TIME ZONE 'UTC')::DATE AS day, scrape_date
    FROM bronze_listings
), k AS (SELECT * FROM r WHERE brand IS NOT NULL AND brand <> '' AND price IS NOT NULL),
span AS (SELECT brand, min(scrape_date) AS lo, max(scrape_date) AS hi FROM k GROUP BY brand),
cal AS (SELECT brand, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT c.brand, c.day, count(k.price) AS sightings, avg(k.price) AS avg_price
FROM cal c LEFT JOIN k ON k.brand = c.brand AND k.day BETWEEN c.day - 6 AND c.day
GROUP BY c.brand, c.day
