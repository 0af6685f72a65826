-- The valid events, and whether each is the first arrival of its key.
-- uses: checked_events
SELECT *, arrival = min(arrival) OVER (PARTITION BY event_key) AS is_first
FROM checked_events
WHERE status = 'valid'
