-- uses: stored_events
WITH applicants AS (
    SELECT job_id, last(custom_track ORDER BY ts, custom_track) FILTER (is_conversion IS NULL) AS verdict,
           count(DISTINCT custom_track) FILTER (is_conversion IS NULL) AS verdicts
    FROM stored_events WHERE uid IS NOT NULL AND is_click IS NULL GROUP BY job_id, uid
)
SELECT job_id, count(*) AS applicants, count(*) FILTER (verdict = 'qualified') AS qualified,
       count(*) FILTER (verdict = 'unqualified') AS unqualified, count(*) FILTER (verdicts = 0) AS pending,
       count(*) FILTER (verdicts = 2) AS conflicting
FROM applicants GROUP BY job_id
