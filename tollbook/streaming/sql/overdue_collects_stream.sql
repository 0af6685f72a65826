-- The collects whose root was still unknown an hour after they arrived.
-- uses: live_collects
SELECT
    seq,
    hash AS transaction_hash,
    root_profile_text AS root_profile_id,
    root_pub_text AS root_pub_id
FROM (SELECT *, arrived_us + 3600000000 AS due_us FROM live_collects WHERE is_first)
WHERE due_us < (SELECT max(arrived_us) FROM all_envelopes)
    AND NOT EXISTS (
        SELECT 1 FROM all_envelopes AS root
        WHERE root.event_key = root_key AND (root.seq IS NULL OR root.arrived_us <= due_us)
    )
