-- uses: tracking_daily_upsert as raw_rows, message_members
SELECT * FROM message_members
