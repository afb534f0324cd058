-- The members of the message for each raw row.
-- uses: timed_rows
SELECT create_time, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts, job_id, custom_track, bid, campaign_id, group_id,
       publisher_id
FROM timed_rows
