-- The valid messages that pass the seven-day duplicate filter.
-- uses: valid_events
WITH RECURSIVE live AS (
    SELECT event_key, seq, arrived_us FROM valid_events WHERE seq IS NOT NULL
),
admitted (event_key, seq, arrived_us) AS (
    SELECT event_key, min(seq), min(arrived_us) FROM live GROUP BY event_key
    UNION ALL
    SELECT event_key, min(live.seq), min(live.arrived_us)
    FROM admitted
    JOIN live USING (event_key)
    WHERE live.arrived_us - admitted.arrived_us >= 604800000000
    GROUP BY event_key
)
SELECT seq FROM admitted
