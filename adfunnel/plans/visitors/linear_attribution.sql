-- uses: stored_events, stored_clicks
WITH touches AS (
    SELECT a.create_time, c.publisher_id, c.campaign_id, 1 / count(*) OVER (PARTITION BY a.create_time) AS earned
    FROM stored_events a
    LEFT JOIN stored_clicks c ON c.uid = a.uid AND c.second BETWEEN a.second - 604800 AND a.second
    WHERE a.is_conversion
)
SELECT publisher_id, campaign_id, sum(earned) AS credit, count(DISTINCT create_time) AS assisted
FROM touches GROUP BY ALL
