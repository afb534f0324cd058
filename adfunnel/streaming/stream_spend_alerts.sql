-- uses: topic_events
WITH running AS (
    SELECT campaign_id, ts::DATE AS dates, unnest([10, 100, 1000]) AS threshold, ts AS reached_ts,
           round(sum(cost) OVER so_far, 6) AS spend, count(*) OVER so_far AS clicks
    FROM topic_events WHERE custom_track = 'click'
    WINDOW so_far AS (PARTITION BY campaign_id, ts::DATE ORDER BY ts)
)
SELECT * FROM running WHERE spend >= threshold
QUALIFY row_number() OVER (PARTITION BY campaign_id, dates, threshold ORDER BY reached_ts) = 1
