-- The topic's limited editions that sold out, with the collect that took the last copy.
-- uses: live_collects
WITH editions AS (
    SELECT *
    FROM valid_events
    WHERE event_type = 'publication' AND seq IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY event_key)
),
sales AS (
    SELECT *, row_number() OVER (PARTITION BY root_key ORDER BY seq) AS copy_number
    FROM live_collects
    WHERE is_first
)
SELECT
    data ->> 'profileId' AS profile_id,
    data ->> 'pubId' AS pub_id,
    collect_limit,
    hash AS closing_hash,
    greatest(editions.seq, sales.seq) AS alert_seq
FROM editions
JOIN sales ON event_key = root_key AND copy_number = collect_limit
