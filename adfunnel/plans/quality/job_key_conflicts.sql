-- uses: stored_clicks
WITH repeated AS (
    SELECT id, count(*) AS job_rows, count(DISTINCT company_id) AS companies
    FROM jobs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
)
SELECT r.id, job_rows, companies, (job_rows - 1) * count(job_id) AS extra_clicks,
       (job_rows - 1) * coalesce(sum(cost), 0) AS extra_spend
FROM repeated r LEFT JOIN stored_clicks ON job_id = r.id
GROUP BY r.id, job_rows, companies
