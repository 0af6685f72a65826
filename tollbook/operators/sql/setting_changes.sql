-- The first arrivals of all three settings.
-- uses: valid_events
SELECT
    arrival,
    source,
    record_id,
    event_type AS setting,
    (data ->> 'timestamp')::BIGINT AS block_time,
    if(setting != 'currency', data ->> 'blockNumber', NULL)::BIGINT AS from_block,
    if(setting != 'currency', data ->> 'transactionIndex', NULL)::INTEGER AS from_index,
    if(setting = 'currency', lower(data ->> 'currency'), NULL) AS token,
    if(setting = 'currency', data ->> 'decimals', NULL)::INTEGER AS decimals,
    if(setting = 'treasury', data ->> 'newTreasury', NULL) AS treasury,
    if(setting = 'treasury_fee', data ->> 'newTreasuryFee', NULL)::BIGINT AS rate
FROM valid_events
WHERE is_first AND event_type IN ('currency', 'treasury', 'treasury_fee')
