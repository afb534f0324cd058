-- uses: stored_events
WITH clicked AS (
    SELECT uid, job_id, min(second) AS one FROM stored_events WHERE is_click AND uid IS NOT NULL GROUP BY ALL
), applied AS (
    SELECT *, (
        SELECT min(second) FROM stored_events e
        WHERE is_conversion AND e.uid = c.uid AND e.job_id = c.job_id AND second BETWEEN one AND one + 604800
    ) AS two
    FROM clicked c
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM stored_events e WHERE is_qualified AND e.uid = a.uid AND e.job_id = a.job_id AND second >= two
    ) AS three
    FROM applied a
)
SELECT job_id, count(*) AS clicked, count(two) AS applied, count(*) FILTER (three) AS qualified,
       median(two - one)::DOUBLE AS median_seconds
FROM judged GROUP BY job_id
