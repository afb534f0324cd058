-- uses: tracking_csv_import as raw_rows, message_members
SELECT m.create_time, CASE WHEN t.create_time IS NULL THEN 'new' ELSE 'changed' END AS change_kind,
       m.* EXCLUDE (create_time)
FROM message_members m LEFT JOIN tracking t ON m.create_time = t.create_time
WHERE t.create_time IS NULL
   OR m.job_id IS DISTINCT FROM t.job_id OR m.custom_track IS DISTINCT FROM t.custom_track
   OR m.bid IS DISTINCT FROM t.bid OR m.campaign_id IS DISTINCT FROM t.campaign_id
   OR m.group_id IS DISTINCT FROM t.group_id OR m.publisher_id IS DISTINCT FROM t.publisher_id
