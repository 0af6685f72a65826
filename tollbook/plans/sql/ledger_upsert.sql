-- The priced archive plus the stored ledger's other keys.
-- uses: fee_ledger_from_archive
SELECT *, 'kept' AS action
FROM stored_ledger ANTI JOIN fee_ledger_from_archive USING (pro_id, hash, log_idx)
UNION ALL
SELECT *, 'updated'
FROM fee_ledger_from_archive SEMI JOIN stored_ledger USING (pro_id, hash, log_idx)
UNION ALL
SELECT *, 'inserted'
FROM fee_ledger_from_archive ANTI JOIN stored_ledger USING (pro_id, hash, log_idx)
