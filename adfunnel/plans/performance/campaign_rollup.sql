-- uses: stored_events
SELECT CASE grouping(campaign_id, group_id, job_id)
           WHEN 0 THEN 'job' WHEN 1 THEN 'group' WHEN 3 THEN 'campaign' ELSE 'total' END AS grain,
       campaign_id, group_id, job_id, count(is_click) AS clicks, count(is_conversion) AS conversions,
       count(is_qualified) AS qualified, count(is_unqualified) AS unqualified, sum(cost) AS spend,
       count(DISTINCT uid) AS visitors
FROM stored_events GROUP BY ROLLUP (campaign_id, group_id, job_id) HAVING count(*) > 0
