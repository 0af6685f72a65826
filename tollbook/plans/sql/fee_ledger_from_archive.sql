-- The ledger of the archived collects.
-- uses: archived_collects, snapshot_offers, snapshot_decimals, collect_settings_asof
SELECT
    collector,
    pub_type,
    profile_id AS pro_id,
    pub_id,
    root_profile_id AS root_pro_id,
    root_pub_id,
    fee_type,
    recipient_type,
    block_number AS blk_num,
    transaction_hash AS hash,
    log_index AS log_idx,
    transaction_index AS idx,
    mirr_addr,
    block_time,
    try_cast(raw_amount || 'e-' || decimals AS DOUBLE) AS amount,
    currency,
    referral_fee,
    recipient AS origin_addr,
    decimals,
    pform_addr,
    pform_rate,
    amount * pform_rate / 10000 AS plt_amount,
    if(recipient_type = 1, amount * referral_fee / 10000, 0) AS mirr_amount,
    amount - plt_amount - mirr_amount AS origin_amount
FROM archived_collects
JOIN snapshot_offers USING (root_profile_id, root_pub_id)
JOIN snapshot_decimals USING (currency)
JOIN collect_settings_asof USING (transaction_hash, log_index)
WHERE decimals >= 0
