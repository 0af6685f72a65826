-- Resends by the whole days since their first arrival.
-- uses: valid_events
WITH delays AS (
    SELECT event_type, (arrived_us - first(arrived_us) OVER copies) // 86400000000 AS days
    FROM valid_events
    WHERE seq IS NOT NULL
    WINDOW copies AS (PARTITION BY event_key ORDER BY seq)
    QUALIFY row_number() OVER copies > 1
)
SELECT DISTINCT
    event_type,
    days,
    count(*) OVER (PARTITION BY event_type, days) AS resends,
    cume_dist() OVER (PARTITION BY event_type ORDER BY days) AS caught_share
FROM delays
