-- Current listings and latest first sighting per site.
SELECT source_site, count(*) AS total, max(first_seen_at) AS ultimo FROM silver_listings GROUP BY source_site
