-- The newest time whose groups have closed once the whole topic is read.
-- uses: topic_events
SELECT max(ts) - INTERVAL 3 MINUTE FROM topic_events
