-- The snapshot's treasury at each chain position where it changed.
SELECT
    [block_number, transaction_index] AS treasury_from,
    min(row_id) AS treasury_row_id,
    arg_min(new_treasury, row_id) AS treasury
FROM treasuries
WHERE transaction_index IS NOT NULL AND new_treasury IS NOT NULL
GROUP BY ALL
