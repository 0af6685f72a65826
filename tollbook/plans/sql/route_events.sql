-- Each event's first arrival and its number of copies.
-- uses: valid_events
SELECT
    event_key,
    event_type,
    if(event_type IN ('collect', 'publication'), event_type, 'settings') AS route,
    arg_min(source, arrival) AS source,
    arg_min(record_id, arrival) AS record_id,
    count(*) AS copies
FROM valid_events
GROUP BY ALL
