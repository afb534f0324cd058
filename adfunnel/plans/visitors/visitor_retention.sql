-- uses: timed_rows
WITH active AS (
    SELECT uid, date_trunc('week', ts)::DATE AS monday FROM timed_rows WHERE uid IS NOT NULL
), cohorts AS (
    SELECT uid, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY uid
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT uid) AS visitors,
       cohort_size, visitors / cohort_size AS retention
FROM active JOIN cohorts USING (uid) GROUP BY 1, 2, 4
