-- Every message, with its type and data if it is well-formed.
WITH documents AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document FROM topic_messages
),
opened AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(document ->> 'timestamp', '[+-]?[0-9]+')
            THEN try_cast(document ->> 'timestamp' AS BIGINT)
        END AS envelope_time,
        json_type(document, '$.type') = 'VARCHAR'
            AND json_type(document, '$.data') = 'OBJECT'
            AND ((document ->> 'timestamp') IS NULL OR envelope_time IS NOT NULL) AS well_formed
    FROM documents
)
SELECT
    'topic_messages' AS source,
    seq AS record_id,
    seq,
    epoch_us(ingest_ts) AS arrived_us,
    make_timestamp(arrived_us)::DATE AS arrival_day,
    payload,
    envelope_time,
    if(well_formed, lower(document ->> 'type'), NULL) AS event_type,
    if(well_formed, json_extract(document, '$.data'), NULL) AS data
FROM opened
