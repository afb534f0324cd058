-- uses: topic_events as counted_events, funnel_groups
WITH arrivals AS (
    SELECT job_id, ts, publisher_id, campaign_id, group_id,
           CASE WHEN bool_or(appended_at <= ts + INTERVAL 3 MINUTE) THEN 'update' ELSE 'insert' END AS change_kind,
           count(*) FILTER (appended_at > ts + INTERVAL 3 MINUTE) AS late_events
    FROM topic_events GROUP BY job_id, ts, publisher_id, campaign_id, group_id
)
SELECT * FROM arrivals JOIN funnel_groups USING (job_id, ts, publisher_id, campaign_id, group_id)
WHERE late_events > 0
