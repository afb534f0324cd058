-- uses: timed_rows
WITH paused AS (
    SELECT *, second - lag(second) OVER (PARTITION BY uid ORDER BY ts, create_time) AS pause
    FROM timed_rows WHERE uid IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY uid ORDER BY ts, create_time) AS session_no
    FROM paused
)
SELECT uid, session_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       first(dl ORDER BY ts, create_time) AS landing_page
FROM numbered GROUP BY uid, session_no
