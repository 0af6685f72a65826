-- The rate and treasury in force at each archived collect.
-- uses: archived_collects, snapshot_rates, snapshot_treasuries
SELECT
    transaction_hash,
    log_index,
    rate AS pform_rate,
    fee_row_id,
    treasury AS pform_addr,
    treasury_row_id
FROM archived_collects
ASOF JOIN snapshot_rates ON [block_number, transaction_index] >= rate_from
ASOF LEFT JOIN snapshot_treasuries ON [block_number, transaction_index] >= treasury_from
WHERE transaction_index IS NOT NULL
