-- The ledger of the topic's first arrivals, with all settings known.
-- uses: live_sales
SELECT * EXCLUDE (seq, is_first, hindsight, priced)
FROM live_sales
WHERE is_first AND hindsight AND priced
QUALIFY seq = min(seq) OVER (PARTITION BY pro_id, hash, log_idx)
