-- Listings unseen for more than 7 days before 2024-03-11 become inactive.
SELECT listing_id,
       CASE WHEN is_active AND last_seen_at < TIMESTAMPTZ '2024-03-04 00:00:00+00' THEN false ELSE is_active END AS is_active,
       CASE WHEN is_active AND last_seen_at < TIMESTAMPTZ '2024-03-04 00:00:00+00'
            THEN TIMESTAMPTZ '2024-03-11 00:00:00+00' ELSE deactivated_at END AS deactivated_at,
       last_seen_at
FROM silver_listings
