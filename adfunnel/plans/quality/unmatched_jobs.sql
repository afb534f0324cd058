-- uses: stored_events
SELECT job_id, CASE WHEN job_id IN (SELECT id FROM jobs) THEN 'no_company' ELSE 'not_listed' END AS reason,
       count(*) AS event_count, sum(cost) AS spend, min(ts) AS first_ts, max(ts) AS last_ts
FROM stored_events
WHERE NOT EXISTS (SELECT 1 FROM jobs WHERE jobs.id = job_id AND company_id IS NOT NULL)
GROUP BY job_id
