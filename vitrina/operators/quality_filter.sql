-- Bronze rows fit for the market tables, as of 2024-04-01.
WITH t AS (
    SELECT id, source_url,
           TRY_CAST(trim(raw_data->>'year') AS INTEGER) AS year,
           TRY_CAST(trim(CASE WHEN json_extract_string(raw_data, '$.price_usd') IS NULL
                               OR trim(json_extract_string(raw_data, '$.price_usd')) = ''
                              THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE json_extract_string(raw_data, '$.price_usd') END) AS DECIMAL(10,2)) AS price_usd,
           nullif(trim(raw_data->>'location_city'), '') AS city
    FROM bronze_listings
)
SELECT id FROM t
WHERE source_url IS NOT NULL
  AND (price_usd IS NULL OR price_usd BETWEEN 500 AND 500000)
  AND (year IS NULL OR year BETWEEN 1995 AND 2025)
  AND (city IS NULL OR lower(city) NOT IN (
      'caracas', 'maracaibo', 'valencia', 'barquisimeto', 'maracay', 'barcelona', 'maturín', 'maturin',
      'san cristóbal', 'san cristobal', 'mérida', 'merida', 'cabimas', 'ciudad bolívar', 'ciudad bolivar',
      'punto fijo', 'los teques', 'guarenas', 'guatire', 'cumaná', 'cumana', 'puerto la cruz', 'puerto ordaz',
      'san tomé', 'san tome', 'acarigua', 'porlamar', 'la victoria', 'cagua', 'turmero', 'calabozo', 'el tigre',
      'zaraza', 'tucupita', 'carabobo'))
