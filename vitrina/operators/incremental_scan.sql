-- Bronze rows after the newest silver last_seen_at (all rows when silver is empty).
SELECT * FROM bronze_listings
WHERE (SELECT max(last_seen_at) FROM silver_listings) IS NULL
   OR scraped_at > (SELECT max(last_seen_at) FROM silver_listings)
