-- uses: decoded_messages
SELECT * EXCLUDE (appended_at, create_time) FROM decoded_messages
