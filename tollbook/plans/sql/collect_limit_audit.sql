-- Each limited edition's sales against its limit.
-- uses: archived_collects, snapshot_offers
WITH sales AS (
    SELECT root_profile_id, root_pub_id, list(block_time ORDER BY block_time) AS times
    FROM archived_collects
    GROUP BY ALL
)
SELECT
    root_profile_id AS profile_id,
    root_pub_id AS pub_id,
    collect_limit,
    coalesce(len(times), 0) AS collects,
    ['open', 'sold_out', 'oversold'][sign(collects - collect_limit) + 2] AS status,
    greatest(collects - collect_limit, 0) AS excess,
    times[collect_limit] AS sold_out_time
FROM snapshot_offers
LEFT JOIN sales USING (root_profile_id, root_pub_id)
WHERE collect_limit IS NOT NULL
