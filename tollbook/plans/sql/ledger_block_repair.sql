-- A block number for each sale that has its log index in place of one.
WITH anchors AS (
    SELECT block_time AS time, min(block) AS block
    FROM (
        SELECT block_time, blk_num AS block FROM stored_ledger WHERE blk_num != log_idx
        UNION ALL SELECT block_time, block_number FROM collects
        UNION ALL SELECT block_time, block_number FROM publications
    )
    GROUP BY ALL
),
placed AS (
    SELECT
        sale.*,
        earlier.block AS block_before,
        later.block AS block_after,
        later.time - earlier.time AS span,
        (later.block - earlier.block)::HUGEINT * (sale.block_time - earlier.time) AS rise
    FROM stored_ledger AS sale
    ASOF LEFT JOIN anchors AS earlier ON sale.block_time >= earlier.time
    ASOF LEFT JOIN anchors AS later ON sale.block_time <= later.time
    WHERE blk_num = log_idx
)
SELECT
    pro_id, hash, log_idx,
    CASE
        WHEN span = 0 THEN block_before
        WHEN span > 0 THEN block_before + (rise - (rise % span + span) % span) // span
        ELSE placed.blk_num
    END::BIGINT AS blk_num,
    CASE WHEN span = 0 THEN 'same_time' WHEN span > 0 THEN 'interpolated' ELSE 'unknown' END
        AS basis,
    block_before, block_after
FROM placed
