-- uses: stored_clicks
WITH judged AS (
    SELECT job_id, publisher_id, cost, op, date_diff('second', changed_at, ts) AS delay
    FROM stored_clicks c JOIN job_changes e ON e.id = c.job_id AND changed_at <= ts
    QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT job_id, publisher_id, count(*) AS clicks, sum(cost) AS spend, max(delay) AS max_seconds_since_deletion
FROM judged WHERE op = 'delete' GROUP BY ALL
