-- The clicks among the stored events.
-- uses: stored_events
SELECT * FROM stored_events WHERE is_click
