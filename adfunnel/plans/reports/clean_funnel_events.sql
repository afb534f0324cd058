-- uses: stored_events
SELECT create_time, ts, ts::DATE AS dates, hour(ts)::INTEGER AS hours, job_id, custom_track,
       CASE WHEN is_click THEN cost ELSE bid END AS bid, campaign_id, group_id, publisher_id
FROM stored_events
