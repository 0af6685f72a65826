-- The snapshot's rate at each chain position where it changed.
SELECT
    [block_number, transaction_index] AS rate_from,
    min(row_id) AS fee_row_id,
    arg_min(new_treasury_fee, row_id) AS rate
FROM treasury_fees
WHERE transaction_index IS NOT NULL AND new_treasury_fee IS NOT NULL
GROUP BY ALL
