-- The messages that the funnel counts.
-- uses: funnel_messages
SELECT * FROM funnel_messages WHERE ts IS NOT NULL
