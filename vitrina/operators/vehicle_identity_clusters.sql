-- Advert URLs linked through shared fingerprints, closed transitively: each
-- URL with a fingerprint, the smallest URL of its component, the component's
-- URL count and distinct sites.
WITH RECURSIVE p AS (
    SELECT DISTINCT source_url,
           coalesce(json_extract_string(raw_data, '$.dedup_hash'),
                    json_extract_string(raw_data, '$.extra_data.dedup_hash')) AS fp
    FROM bronze_listings
), e AS (
    SELECT DISTINCT a.source_url AS src, b.source_url AS dst
    FROM p a JOIN p b ON a.fp = b.fp
    WHERE a.fp IS NOT NULL
), reach(src, dst) AS (
    SELECT src, dst FROM e
    UNION
    SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src
), comp AS (
    SELECT src AS source_url, min(dst) AS cluster_id FROM reach GROUP BY src
), sites AS (
    SELECT DISTINCT source_url, source_site FROM bronze_listings
), stats AS (
    SELECT c.cluster_id, count(DISTINCT c.source_url) AS cluster_size, count(DISTINCT s.source_site) AS sites
    FROM comp c LEFT JOIN sites s ON s.source_url = c.source_url
    GROUP BY c.cluster_id
)
SELECT c.source_url, c.cluster_id, st.cluster_size, st.sites
FROM comp c JOIN stats st ON st.cluster_id = c.cluster_id
