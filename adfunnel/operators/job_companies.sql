-- The one company and category of each job.
SELECT id::DOUBLE AS job_id, min(company_id) AS company_id, min(category) AS category
FROM jobs WHERE id IS NOT NULL GROUP BY ALL
