-- uses: stored_events, stored_clicks
SELECT c.create_time AS click_key, a.create_time AS conversion_key, uid, job_id, c.publisher_id,
       a.second - c.second AS seconds_to_apply
FROM stored_clicks c JOIN stored_events a USING (uid, job_id)
WHERE a.is_conversion AND a.second - c.second BETWEEN 0 AND 1800
