-- uses: decoded_messages
WITH lagging AS (
    SELECT msg_partition, appended_at::DATE AS dates, greatest(0, date_diff('second', ts, max(ts) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS lateness
    FROM decoded_messages WHERE ts IS NOT NULL
)
SELECT msg_partition, dates, count(*) AS messages, count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness >= 180) AS late_3_minutes, count(*) FILTER (lateness >= 3600) AS late_1_hour,
       max(lateness) AS max_lateness
FROM lagging GROUP BY ALL
