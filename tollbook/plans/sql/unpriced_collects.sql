-- The archived collects without a ledger row, and why.
-- uses: fee_ledger_from_archive
SELECT
    sale.transaction_hash,
    log_index,
    root_profile_id,
    root_pub_id,
    CASE
        WHEN transaction_index IS NULL THEN 'no_position'
        WHEN root.row_id IS NULL THEN 'unknown_publication'
        WHEN module_address IS NULL THEN 'free_publication'
        WHEN raw_amount IS NULL THEN 'invalid_publication'
        WHEN decimals IS NULL THEN 'unknown_currency'
        WHEN decimals < 0 THEN 'negative_decimals'
        ELSE 'no_rate'
    END AS reason,
    currency
FROM archived_collects AS sale
LEFT JOIN snapshot_offers USING (root_profile_id, root_pub_id)
LEFT JOIN snapshot_decimals USING (currency)
LEFT JOIN publications AS root ON root.profile_id = root_profile_id AND root.pub_id = root_pub_id
LEFT JOIN fee_modules ON collect_module = module_address
WHERE NOT EXISTS (
    SELECT 1 FROM fee_ledger_from_archive WHERE hash = sale.transaction_hash AND log_idx = log_index
)
