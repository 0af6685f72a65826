-- Snapshot rows and messages as events, with their key and their place in the order of arrival.
-- uses: message_envelopes
WITH united AS (
    SELECT * FROM message_envelopes
    UNION ALL BY NAME
    SELECT 'publications' AS source, row_id AS record_id, 'publication' AS event_type, json_object(
        'profileId', profile_id, 'pubId', pub_id, 'type', pub_type,
        'collectModule', collect_module, 'collectModuleReturnData', collect_module_return_data
    ) AS data
    FROM publications
    UNION ALL BY NAME
    SELECT 'currencies' AS source, row_id AS record_id, 'currency' AS event_type, json_object(
        'currency', currency, 'decimals', decimals,
        'transactionHash', transaction_hash, 'logIndex', log_index, 'timestamp', block_time
    ) AS data
    FROM currencies
    UNION ALL BY NAME
    SELECT 'treasuries' AS source, row_id AS record_id, 'treasury' AS event_type, json_object(
        'blockNumber', block_number, 'transactionIndex', transaction_index,
        'newTreasury', new_treasury,
        'transactionHash', transaction_hash, 'logIndex', log_index, 'timestamp', block_time
    ) AS data
    FROM treasuries
    UNION ALL BY NAME
    SELECT
        'treasury_fees' AS source, row_id AS record_id, 'treasury_fee' AS event_type, json_object(
            'blockNumber', block_number, 'transactionIndex', transaction_index,
            'newTreasuryFee', new_treasury_fee,
            'transactionHash', transaction_hash, 'logIndex', log_index, 'timestamp', block_time
        ) AS data
    FROM treasury_fees
)
SELECT
    *,
    event_type || chr(1) || if(
        event_type = 'publication',
        (data ->> 'profileId') || chr(1) || (data ->> 'pubId'),
        (data ->> 'transactionHash') || chr(1) || (data ->> 'logIndex')
    ) AS event_key,
    row_number() OVER (ORDER BY seq NULLS FIRST, record_id, source) AS arrival
FROM united
