-- The copies that differ from their first arrival.
-- uses: valid_events
WITH collect_fields AS (
    SELECT *, unnest([
        'blockNumber', 'collector', 'profileId', 'pubId', 'referral', 'rootProfileId', 'rootPubId',
        'timestamp', 'transactionIndex'
    ]) AS name
    FROM valid_events
    WHERE event_type = 'collect'
),
cells AS (
    SELECT seq, event_key, is_first, name, data ->> name AS value FROM collect_fields
    UNION ALL
    SELECT
        seq,
        event_key,
        is_first,
        unnest(['collectModule', 'type', 'amount', 'currency', 'recipient', 'referralFee']),
        unnest([
            data ->> 'collectModule', lower(data ->> 'type'), raw_amount, currency, recipient,
            referral_fee::VARCHAR
        ])
    FROM valid_events
    WHERE event_type = 'publication'
)
SELECT
    resent.seq,
    event_key,
    original.seq AS first_seq,
    string_agg(name, ',' ORDER BY name) AS differing
FROM cells AS resent
JOIN cells AS original USING (event_key, name)
WHERE original.is_first AND resent.value IS DISTINCT FROM original.value
GROUP BY ALL
