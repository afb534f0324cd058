-- uses: stored_clicks, job_companies
WITH observed AS (
    SELECT job_id, ln(avg(bid)) AS x, ln(count(*)) AS y
    FROM stored_clicks WHERE isfinite(bid) AND bid > 0 GROUP BY job_id, ts::DATE
)
SELECT category, count(*) AS observations,
       CASE WHEN var_pop(x) >= 1e-12 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) >= 1e-12 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) >= 1e-12 AND var_pop(y) >= 1e-12 THEN corr(y, x) ** 2 END AS r_squared
FROM observed JOIN job_companies USING (job_id) WHERE category IS NOT NULL GROUP BY category
