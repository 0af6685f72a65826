-- What a complete archive of the topic holds.
SELECT
    make_timestamp(epoch_us(ingest_ts))::DATE AS arrival_day,
    partition_no,
    count(*) AS messages,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset
FROM topic_messages
GROUP BY ALL
