-- Every event with its status, and a publication's terms.
-- uses: all_envelopes, publication_terms
WITH required (event_type, fields, bits) AS (
    VALUES
        ('collect', ['profileId', 'pubId', 'rootProfileId', 'rootPubId'], 32),
        ('collect', ['logIndex', 'transactionIndex'], 32),
        ('collect', ['blockNumber', 'timestamp'], 64),
        ('publication', ['type', 'collectModuleReturnData'], NULL),
        ('currency', ['currency'], NULL),
        ('currency', ['logIndex', 'decimals'], 32),
        ('currency', ['timestamp'], 64),
        ('treasury', ['newTreasury'], NULL),
        ('treasury', ['logIndex', 'transactionIndex'], 32),
        ('treasury', ['blockNumber', 'timestamp'], 64),
        ('treasury_fee', ['logIndex', 'transactionIndex'], 32),
        ('treasury_fee', ['newTreasuryFee', 'blockNumber', 'timestamp'], 64)
),
field_values AS (
    SELECT arrival, bits, data ->> unnest(fields) AS value
    FROM all_envelopes
    JOIN required USING (event_type)
),
incomplete AS (
    SELECT arrival
    FROM field_values
    WHERE value IS NULL
        OR (bits IS NOT NULL AND NOT regexp_full_match(value, '[+-]?[0-9]+'))
        OR (bits = 32 AND try_cast(value AS INTEGER) IS NULL)
        OR (bits = 64 AND try_cast(value AS BIGINT) IS NULL)
)
SELECT
    *,
    CASE
        WHEN event_type IS NULL THEN 'bad_envelope'
        WHEN event_type NOT IN (SELECT event_type FROM required) THEN 'unknown_type'
        WHEN event_type = 'publication' AND fee_type IS NULL THEN 'free'
        WHEN event_key IS NULL THEN 'missing_key'
        WHEN arrival IN (SELECT arrival FROM incomplete) THEN 'bad_field'
        WHEN NOT decodes THEN 'bad_terms'
        ELSE 'valid'
    END AS status
FROM all_envelopes
LEFT JOIN publication_terms USING (source, record_id)
