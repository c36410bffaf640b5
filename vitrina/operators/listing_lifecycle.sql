-- Lifecycle columns of the listings a refresh keeps (as of 2024-04-01): the
-- newest sighting per URL of the bronze rows after the silver high-water mark,
-- if it passes the quality rules, with its first sighting carried over from
-- silver.
WITH batch AS (
    SELECT * FROM bronze_listings
    WHERE (SELECT max(last_seen_at) FROM silver_listings) IS NULL
       OR scraped_at > (SELECT max(last_seen_at) FROM silver_listings)
), newest AS (
    SELECT * FROM batch
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY scraped_at DESC, id DESC) = 1
), t AS (
    SELECT source_url, scraped_at,
           TRY_CAST(trim(raw_data->>'year') AS INTEGER) AS year,
           TRY_CAST(trim(CASE WHEN json_extract_string(raw_data, '$.price_usd') IS NULL
                               OR trim(json_extract_string(raw_data, '$.price_usd')) = ''
                              THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE json_extract_string(raw_data, '$.price_usd') END) AS DECIMAL(10,2)) AS price_usd,
           nullif(trim(raw_data->>'location_city'), '') AS city,
           TRY_CAST(trim(raw_data->>'doors') AS INTEGER) AS doors
    FROM newest
), kept AS (
    SELECT * FROM t
    WHERE source_url IS NOT NULL
      AND (price_usd IS NULL OR price_usd BETWEEN 500 AND 500000)
      AND (year IS NULL OR year BETWEEN 1995 AND 2025)
      AND (city IS NULL OR lower(city) NOT IN (
          'caracas', 'maracaibo', 'valencia', 'barquisimeto', 'maracay', 'barcelona', 'maturín', 'maturin',
          'san cristóbal', 'san cristobal', 'mérida', 'merida', 'cabimas', 'ciudad bolívar', 'ciudad bolivar',
          'punto fijo', 'los teques', 'guarenas', 'guatire', 'cumaná', 'cumana', 'puerto la cruz', 'puerto ordaz',
          'san tomé', 'san tome', 'acarigua', 'porlamar', 'la victoria', 'cagua', 'turmero', 'calabozo', 'el tigre',
          'zaraza', 'tucupita', 'carabobo'))
), f AS (
    SELECT k.*, coalesce(s.first_seen_at, k.scraped_at) AS first_seen_at, md5(k.source_url) AS h
    FROM kept k LEFT JOIN silver_listings s ON s.source_url = k.source_url
)
SELECT source_url,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS listing_id,
       first_seen_at,
       scraped_at AS last_seen_at,
       CAST(trunc((epoch_us(scraped_at) - epoch_us(first_seen_at)) / 86400000000) AS INTEGER) AS days_on_market,
       true AS is_active,
       CAST(NULL AS TIMESTAMPTZ) AS deactivated_at,
       CASE WHEN doors IN (2, 4) THEN doors END AS doors
FROM f
