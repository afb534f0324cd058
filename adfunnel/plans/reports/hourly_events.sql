-- The stored events with their time cut to the hour.
-- uses: stored_events
SELECT * REPLACE (date_trunc('hour', ts) AS ts) FROM stored_events
