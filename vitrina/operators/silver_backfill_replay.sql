-- Silver rebuilt by replaying bronze one UTC day at a time: per day, the
-- newest row of each URL is kept if it passes the quality rules of that day
-- (as of the next midnight); first and last kept sightings per URL, activity
-- as of the end of the last day.
WITH newest AS (
    SELECT * FROM bronze_listings
    QUALIFY row_number() OVER (PARTITION BY source_url, scrape_date ORDER BY scraped_at DESC, id DESC) = 1
), t AS (
    SELECT source_url, scraped_at, scrape_date,
           TRY_CAST(trim(raw_data->>'year') AS INTEGER) AS year,
           TRY_CAST(trim(CASE WHEN json_extract_string(raw_data, '$.price_usd') IS NULL
                               OR trim(json_extract_string(raw_data, '$.price_usd')) = ''
                              THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE json_extract_string(raw_data, '$.price_usd') END) AS DECIMAL(10,2)) AS price_usd,
           nullif(trim(raw_data->>'location_city'), '') AS city
    FROM newest
), kept AS (
    SELECT * FROM t
    WHERE (price_usd IS NULL OR price_usd BETWEEN 500 AND 500000)
      AND (year IS NULL OR year BETWEEN 1995 AND year(scrape_date + INTERVAL 1 DAY) + 1)
      AND (city IS NULL OR lower(city) NOT IN (
          'caracas', 'maracaibo', 'valencia', 'barquisimeto', 'maracay', 'barcelona', 'maturín', 'maturin',
          'san cristóbal', 'san cristobal', 'mérida', 'merida', 'cabimas', 'ciudad bolívar', 'ciudad bolivar',
          'punto fijo', 'los teques', 'guarenas', 'guatire', 'cumaná', 'cumana', 'puerto la cruz', 'puerto ordaz',
          'san tomé', 'san tome', 'acarigua', 'porlamar', 'la victoria', 'cagua', 'turmero', 'calabozo', 'el tigre',
          'zaraza', 'tucupita', 'carabobo'))
), final_as_of AS (
    SELECT CAST(max(scrape_date) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS t FROM bronze_listings
)
SELECT source_url, min(scraped_at) AS first_seen_at, max(scraped_at) AS last_seen_at,
       max(scraped_at) >= (SELECT t FROM final_as_of) - INTERVAL 7 DAY AS is_active,
       CAST(trunc((epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 86400000000) AS INTEGER) AS days_on_market
FROM kept
GROUP BY source_url
