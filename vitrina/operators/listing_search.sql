-- Current listings matching brand 'toyota', model 'trekka', year 2021.
SELECT listing_id, source_site, brand, model, year, price_usd, mileage_km, location_city, source_url
FROM silver_listings
WHERE contains(lower(brand), 'toyota') AND contains(lower(model), 'trekka') AND year = 2021
