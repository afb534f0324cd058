-- uses: stored_clicks
WITH paced AS (
    SELECT *, count(*) OVER (PARTITION BY uid ORDER BY second RANGE 59 PRECEDING) AS recent
    FROM stored_clicks WHERE uid IS NOT NULL
)
SELECT uid, max(recent) AS peak_clicks, first(ts ORDER BY recent DESC, ts) AS peak_ts, count(*) AS clicks,
       sum(cost) AS spend, count(DISTINCT job_id) AS jobs_clicked
FROM paced GROUP BY uid HAVING max(recent) >= 20
