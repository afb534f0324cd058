-- The events that are not late when the topic is delivered week by week.
-- uses: topic_events
WITH weekly AS (
    SELECT date_trunc('week', appended_at) AS delivery,
           max(max(ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM topic_events GROUP BY delivery
)
SELECT * FROM topic_events JOIN weekly ON delivery = date_trunc('week', appended_at)
WHERE newest_before IS NULL OR ts > newest_before - INTERVAL 3 MINUTE
