-- The rejected events.
-- uses: checked_events
SELECT source, record_id, event_type, status AS reason, payload
FROM checked_events
WHERE status NOT IN ('valid', 'free')
