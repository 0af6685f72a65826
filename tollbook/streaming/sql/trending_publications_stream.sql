-- The five most collected roots of each sliding day.
-- uses: live_collects
WITH windowed AS (
    SELECT *, (floor(block_time / 21600)::BIGINT - unnest(range(4))) * 21600 AS window_start
    FROM live_collects
    WHERE is_first
)
SELECT
    window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY count(*) DESC, root_pro_id, root_pub_id
    )::INTEGER AS place,
    root_pro_id,
    root_pub_id,
    count(*) AS collects
FROM windowed
GROUP BY window_start, root_pro_id, root_pub_id
QUALIFY place <= 5
