-- The stored ledger with each sale's buyer, UTC day and month.
SELECT
    *,
    lower(collector) AS buyer,
    make_timestamp(block_time * 1000000)::DATE AS day,
    date_trunc('month', day)::DATE AS month
FROM stored_ledger
