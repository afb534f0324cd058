-- uses: timed_rows, decoded_messages
WITH stored AS (
    SELECT ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id FROM timed_rows
), sent AS (
    SELECT ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id FROM decoded_messages
), sides AS (
    SELECT 'stored' AS side, * FROM stored
    UNION ALL SELECT 'sent', * FROM sent
    UNION ALL SELECT 'missing', * FROM (FROM stored EXCEPT ALL FROM sent)
    UNION ALL SELECT 'surplus', * FROM (FROM sent EXCEPT ALL FROM stored)
)
SELECT ts::DATE AS dates, CASE WHEN isnan(job_id) THEN 0 ELSE job_id END AS job_id,
       count(*) FILTER (side = 'stored') AS stored_events, count(*) FILTER (side = 'sent') AS published_events,
       count(*) FILTER (side = 'missing') AS missing, count(*) FILTER (side = 'surplus') AS surplus
FROM sides WHERE ts::DATE BETWEEN '2024-03-25' AND '2024-03-31' GROUP BY 1, 2
