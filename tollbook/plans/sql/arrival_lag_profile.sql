-- Lag and disorder per arrival day and type.
-- uses: message_envelopes
WITH timed AS (
    SELECT *, try_cast(data ->> 'timestamp' AS BIGINT) AS happened
    FROM message_envelopes
    WHERE event_type IN ('collect', 'publication', 'currency', 'treasury', 'treasury_fee')
        AND regexp_full_match(data ->> 'timestamp', '[+-]?[0-9]+')
        AND happened BETWEEN 0 AND 1099511627776
),
ordered AS (
    SELECT
        *,
        arrived_us // 1000000 - happened AS delay,
        happened < max(happened) OVER (PARTITION BY event_type ORDER BY seq) AS overtaken
    FROM timed
)
SELECT
    arrival_day,
    event_type,
    count(*) AS messages,
    count(*) FILTER (overtaken) AS out_of_order,
    list(delay ORDER BY delay)[ceil(0.5 * count(*))::BIGINT] AS lag_p50,
    list(delay ORDER BY delay)[ceil(0.99 * count(*))::BIGINT] AS lag_p99,
    max(delay) AS lag_max
FROM ordered
GROUP BY arrival_day, event_type
