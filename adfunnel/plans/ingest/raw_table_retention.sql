-- uses: timed_rows
SELECT create_time, if(e.ts < '2024-03-18', 'archive', 'raw') AS stored_in,
       t.job_id, t.custom_track, t.bid, t.campaign_id, t.group_id, t.publisher_id,
       if(stored_in = 'raw', t.uid, NULL) AS uid, if(stored_in = 'raw', t.id, NULL) AS id
FROM tracking t LEFT JOIN timed_rows e USING (create_time)
