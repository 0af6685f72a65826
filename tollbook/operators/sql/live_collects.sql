-- The topic's valid collects under the ledger's column names, resends included.
-- uses: valid_events
SELECT
    seq,
    arrival,
    arrived_us,
    is_first,
    data ->> 'rootProfileId' AS root_profile_text,
    data ->> 'rootPubId' AS root_pub_text,
    concat_ws(chr(1), 'publication', root_profile_text, root_pub_text) AS root_key,
    data ->> 'collector' AS collector,
    (data ->> 'profileId')::BIGINT AS pro_id,
    (data ->> 'pubId')::BIGINT AS pub_id,
    root_profile_text::BIGINT AS root_pro_id,
    root_pub_text::BIGINT AS root_pub_id,
    if(pro_id = root_pro_id AND pub_id = root_pub_id, 0, 1) AS recipient_type,
    (data ->> 'blockNumber')::BIGINT AS blk_num,
    data ->> 'transactionHash' AS hash,
    (data ->> 'logIndex')::BIGINT AS log_idx,
    (data ->> 'transactionIndex')::INTEGER AS idx,
    if(recipient_type = 1, data ->> 'referral', NULL) AS mirr_addr,
    (data ->> 'timestamp')::BIGINT AS block_time
FROM valid_events
WHERE event_type = 'collect'
