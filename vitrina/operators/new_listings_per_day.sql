-- Adverts first seen per Panama-local day and site.
SELECT (first_seen_at AT TIME ZONE 'America/Panama')::DATE AS fecha, source_site,
       count(*) AS new_listings, count(*) FILTER (WHERE is_active) AS still_active
FROM silver_listings GROUP BY ALL
