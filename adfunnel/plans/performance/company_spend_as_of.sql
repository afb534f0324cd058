-- uses: stored_clicks, job_companies
WITH billed AS (
    SELECT ts, cost,
           CASE WHEN op IS NULL THEN j.company_id WHEN op <> 'delete' THEN e.company_id END AS company_id
    FROM stored_clicks c
    LEFT JOIN job_companies j USING (job_id)
    LEFT JOIN job_changes e ON e.id = c.job_id AND changed_at <= ts
    QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT company_id, ts::DATE AS dates, count(*) AS clicks, sum(cost) AS spend FROM billed GROUP BY ALL
