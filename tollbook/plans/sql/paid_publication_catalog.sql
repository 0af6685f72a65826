-- The first valid version of each publication.
-- uses: valid_events
SELECT
    data ->> 'profileId' AS profile_id,
    data ->> 'pubId' AS pub_id,
    lower(data ->> 'type') AS pub_type,
    fee_type,
    raw_amount,
    currency,
    recipient,
    referral_fee,
    seq AS first_seq
FROM valid_events
WHERE is_first AND event_type = 'publication'
