-- Valid events by whether the snapshots, the topic or both hold them.
-- uses: valid_events
WITH ends (event_type, snapshot_end) AS (
    SELECT 'publication', max(block_time) FROM publications
    UNION ALL SELECT 'currency', max(block_time) FROM currencies
    UNION ALL SELECT 'treasury', max(block_time) FROM treasuries
    UNION ALL SELECT 'treasury_fee', max(block_time) FROM treasury_fees
),
old_enough AS (
    SELECT event_key
    FROM valid_events
    JOIN ends USING (event_type)
    WHERE regexp_full_match(data ->> 'timestamp', '[+-]?[0-9]+')
        AND try_cast(data ->> 'timestamp' AS BIGINT) <= snapshot_end
)
SELECT
    event_type,
    CASE
        WHEN event_key NOT IN (SELECT event_key FROM valid_events WHERE seq IS NOT NULL)
            THEN 'snapshot'
        WHEN event_key IN (SELECT event_key FROM valid_events WHERE seq IS NULL) THEN 'both'
        WHEN event_key IN (SELECT event_key FROM old_enough) THEN 'snapshot_gap'
        ELSE 'topic'
    END AS origin,
    count(DISTINCT event_key) AS events,
    count(seq) AS messages,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM valid_events
GROUP BY ALL
