-- uses: topic_events
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM topic_events WHERE custom_track = 'click'
)
SELECT publisher_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS clicks,
       sum(cost) AS spend, max(cost) AS max_bid
FROM windowed WHERE window_start <= (SELECT max(ts) - INTERVAL 63 MINUTE FROM windowed) GROUP BY ALL
