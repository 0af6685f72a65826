-- Each archived collect of an offer with that offer's terms.
-- uses: archived_collects, snapshot_offers
SELECT
    transaction_hash, log_index, root_profile_id, root_pub_id, pub_type, fee_type, raw_amount,
    currency, referral_fee, recipient AS origin_addr, recipient_type, mirr_addr
FROM archived_collects
JOIN snapshot_offers USING (root_profile_id, root_pub_id)
