-- Purchases and buyers per hour.
-- uses: live_collects
SELECT
    floor(block_time / 3600)::BIGINT * 3600 AS hour_start,
    count(*) AS collects,
    count(*) FILTER (recipient_type = 1) AS mirror_collects,
    count(DISTINCT lower(collector)) AS collectors
FROM live_collects
WHERE is_first
GROUP BY ALL
