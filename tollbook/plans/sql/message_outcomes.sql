-- Messages per arrival day, type and outcome.
-- uses: live_sales
SELECT
    arrival_day,
    if(status IN ('bad_envelope', 'unknown_type'), 'other', event_type) AS event_type,
    CASE
        WHEN status = 'free' THEN 'free'
        WHEN status != 'valid' THEN 'invalid'
        WHEN arrival NOT IN (
            SELECT min(arrival) FROM valid_events GROUP BY event_key
        ) THEN 'duplicate'
        WHEN event_type != 'collect' THEN 'stored'
        WHEN sale.seq IS NULL THEN 'waiting'
        WHEN NOT priced THEN 'unpriceable'
        ELSE 'priced'
    END AS outcome,
    count(*) AS messages
FROM checked_events AS message
LEFT JOIN live_sales AS sale ON sale.seq = message.seq AND hindsight
WHERE message.seq IS NOT NULL
GROUP BY ALL
