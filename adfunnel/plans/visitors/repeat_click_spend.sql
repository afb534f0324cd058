-- uses: stored_clicks
WITH judged AS (
    SELECT *, uid IS NOT NULL
              AND second - lag(second) OVER (PARTITION BY uid, job_id ORDER BY ts, create_time) <= 10 AS is_repeat
    FROM stored_clicks
)
SELECT publisher_id, ts::DATE AS dates, count(*) AS clicks, sum(cost) AS spend,
       count(*) FILTER (is_repeat) AS repeat_clicks, coalesce(sum(cost) FILTER (is_repeat), 0) AS repeat_spend
FROM judged GROUP BY ALL
