-- The fields of each event type by JSON kind.
-- uses: message_envelopes
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY event_type) AS total FROM message_envelopes
)
SELECT
    event_type,
    entry.key AS field,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(entry.type)
        ELSE 'number'
    END AS kind,
    count(*) AS messages,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    count(*) / max(total) AS share
FROM counted, json_each(data) AS entry
GROUP BY ALL
