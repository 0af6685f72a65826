-- The collects of each root that has no valid publication.
-- uses: live_collects
WITH roots AS (
    SELECT event_key AS root_key, list(DISTINCT status) AS statuses FROM checked_events GROUP BY ALL
)
SELECT
    root_profile_text AS root_profile_id,
    root_pub_text AS root_pub_id,
    CASE WHEN statuses IS NULL THEN 'unknown' WHEN statuses = ['free'] THEN 'free' ELSE 'invalid'
    END AS cause,
    count(*) AS collects,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM live_collects
LEFT JOIN roots USING (root_key)
WHERE is_first AND list_contains(statuses, 'valid') IS NOT TRUE
GROUP BY ALL
