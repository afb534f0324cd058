-- uses: stored_clicks
WITH visited AS (
    SELECT DISTINCT uid, ts::DATE AS dates, job_id FROM stored_clicks WHERE uid IS NOT NULL
), pairs AS (
    SELECT a.job_id, b.job_id AS related_job_id, count(*) AS shared_days
    FROM visited a JOIN visited b ON a.uid = b.uid AND a.dates = b.dates AND a.job_id <> b.job_id GROUP BY ALL
)
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY shared_days DESC, related_job_id))::INTEGER AS place,
       related_job_id, shared_days, shared_days / own_days AS confidence
FROM pairs JOIN (SELECT job_id, count(*) AS own_days FROM visited GROUP BY job_id) USING (job_id)
QUALIFY place <= 5
