-- uses: topic_events, final_watermark, edited_jobs
WITH closed AS (
    SELECT job_id, ts, publisher_id, campaign_id, group_id, count(*) AS event_count,
           sum(cost) FILTER (custom_track = 'click') AS spend_hour
    FROM topic_events WHERE ts <= (FROM final_watermark) GROUP BY ALL
), phased AS (
    SELECT *, coalesce(ts > (SELECT max(ts) - INTERVAL 3 MINUTE FROM topic_events WHERE ts < '2024-04-01'), true)
              AS after_edit
    FROM closed
), versions AS (
    SELECT id, company_id, false AS edited FROM jobs UNION ALL SELECT id, company_id, true FROM edited_jobs
)
SELECT job_id, ts, publisher_id, campaign_id, group_id, company_id, event_count, spend_hour
FROM phased LEFT JOIN versions ON id = job_id AND edited = after_edit
