-- uses: stored_events, job_companies
WITH totals AS (
    SELECT job_id, count(is_click) AS clicks, count(is_conversion) AS conversions,
           count(is_qualified) AS qualified, count(is_unqualified) AS unqualified, sum(cost) AS spend
    FROM stored_events GROUP BY job_id
)
SELECT company_id, (row_number() OVER (
           PARTITION BY company_id ORDER BY qualified DESC, conversions DESC, clicks DESC, job_id
       ))::INTEGER AS place, totals.*
FROM totals JOIN job_companies USING (job_id) WHERE company_id IS NOT NULL
QUALIFY place <= 3
