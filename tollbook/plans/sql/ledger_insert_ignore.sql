-- The stored ledger plus the priced archive's new keys.
-- uses: fee_ledger_from_archive
SELECT *, 'kept' AS action
FROM stored_ledger ANTI JOIN fee_ledger_from_archive USING (pro_id, hash, log_idx)
UNION ALL
SELECT *, 'ignored'
FROM stored_ledger SEMI JOIN fee_ledger_from_archive USING (pro_id, hash, log_idx)
UNION ALL
SELECT *, 'inserted'
FROM fee_ledger_from_archive ANTI JOIN stored_ledger USING (pro_id, hash, log_idx)
