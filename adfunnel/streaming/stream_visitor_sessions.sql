-- uses: visitor_sessions
SELECT * EXCLUDE (session_no, landing_page) FROM visitor_sessions
WHERE last_ts <= (SELECT max(last_ts) - INTERVAL 33 MINUTE FROM visitor_sessions)
