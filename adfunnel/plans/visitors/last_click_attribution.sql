-- uses: stored_events, stored_clicks
SELECT a.create_time, a.job_id, a.ts, c.create_time AS click_key, c.publisher_id, c.campaign_id,
       a.second - c.second AS seconds_to_apply
FROM stored_events a
LEFT JOIN stored_clicks c ON c.uid = a.uid AND c.job_id = a.job_id AND c.second BETWEEN a.second - 604800 AND a.second
WHERE a.is_conversion
QUALIFY row_number() OVER (PARTITION BY a.create_time ORDER BY c.second DESC, c.create_time DESC) = 1
