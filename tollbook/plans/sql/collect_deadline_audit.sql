-- The archived collects after their root's deadline.
-- uses: archived_collects, snapshot_offers, snapshot_decimals
SELECT
    transaction_hash,
    log_index,
    root_profile_id,
    root_pub_id,
    deadline,
    block_time - deadline AS seconds_late,
    currency,
    try_cast(raw_amount || 'e-' || decimals AS DOUBLE) AS amount
FROM archived_collects
JOIN snapshot_offers USING (root_profile_id, root_pub_id)
LEFT JOIN snapshot_decimals USING (currency)
WHERE block_time > deadline
