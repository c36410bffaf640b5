-- Bronze sightings located in an excluded foreign city.
WITH c AS (SELECT source_site, source_url, lower(trim(raw_data->>'location_city')) AS city FROM bronze_listings)
SELECT source_site, city, count(*) AS sightings, count(DISTINCT source_url) AS urls
FROM c
WHERE city IN ('caracas', 'maracaibo', 'valencia', 'barquisimeto', 'maracay', 'barcelona', 'maturín', 'maturin',
      'san cristóbal', 'san cristobal', 'mérida', 'merida', 'cabimas', 'ciudad bolívar', 'ciudad bolivar',
      'punto fijo', 'los teques', 'guarenas', 'guatire', 'cumaná', 'cumana', 'puerto la cruz', 'puerto ordaz',
      'san tomé', 'san tome', 'acarigua', 'porlamar', 'la victoria', 'cagua', 'turmero', 'calabozo', 'el tigre',
      'zaraza', 'tucupita', 'carabobo')
GROUP BY ALL
