-- The last write of each key.
-- uses: ledger_writes
SELECT * EXCLUDE (seq)
FROM ledger_writes
QUALIFY seq = max(seq) OVER (PARTITION BY pro_id, hash, log_idx)
