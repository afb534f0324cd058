-- uses: stored_events, job_companies
SELECT company_id, ts::DATE AS dates, count(DISTINCT job_id) AS active_jobs, count(is_click) AS clicks,
       count(is_conversion) AS conversions, count(is_qualified) AS qualified, count(is_unqualified) AS unqualified,
       sum(cost) AS spend, conversions / nullif(clicks, 0) AS conversion_rate,
       qualified / nullif(qualified + unqualified, 0) AS qualified_rate
FROM stored_events LEFT JOIN job_companies USING (job_id) GROUP BY 1, 2
