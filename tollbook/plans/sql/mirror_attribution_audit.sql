-- The mirror sales that did not come through an earlier mirror of their root.
-- uses: archived_collects
SELECT
    sale.transaction_hash,
    log_index,
    profile_id,
    pub_id,
    root_profile_id,
    root_pub_id,
    CASE
        WHEN mirror.row_id IS NULL THEN 'unknown_mirror'
        WHEN lower(pub_type) IS DISTINCT FROM 'mirror' THEN 'not_a_mirror'
        WHEN (profile_id_pointed = root_profile_id AND pub_id_pointed = root_pub_id) IS NOT TRUE
            THEN 'other_root'
        WHEN sale.block_time < mirror.block_time THEN 'before_mirror'
    END AS finding
FROM archived_collects AS sale
LEFT JOIN publications AS mirror USING (profile_id, pub_id)
WHERE recipient_type = 1 AND finding IS NOT NULL
