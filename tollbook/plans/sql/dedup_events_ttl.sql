-- Each valid message with the admitted copy that covers it.
-- uses: admissions
SELECT
    live.seq,
    event_key,
    admissions.seq IS NOT NULL AS admitted,
    max(admissions.seq) OVER (PARTITION BY event_key ORDER BY live.seq) AS admitted_seq
FROM valid_events AS live
LEFT JOIN admissions ON live.seq = admissions.seq
WHERE live.seq IS NOT NULL
