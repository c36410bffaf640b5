-- First failed validation rule of each scraped item.
SELECT ingest_seq,
       CASE WHEN source_url IS NULL OR source_url = '' THEN 'missing_url'
            WHEN source_site IS NULL OR source_site = '' THEN 'missing_site'
            WHEN NOT starts_with(source_url, 'http') THEN 'bad_url' END AS reject_reason,
       reject_reason IS NULL AS is_valid
FROM raw_items
