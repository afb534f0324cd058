-- uses: topic_events
SELECT job_id, date_trunc('hour', ts) AS hour_start, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       count(*) FILTER (custom_track = 'qualified') AS qualified,
       count(*) FILTER (custom_track = 'unqualified') AS unqualified,
       coalesce(sum(cost) FILTER (custom_track = 'click'), 0) AS spend
FROM topic_events GROUP BY ALL
