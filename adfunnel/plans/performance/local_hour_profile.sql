-- uses: stored_events
WITH placed AS (
    SELECT *, CASE WHEN tz BETWEEN -840 AND 720 AND tz = floor(tz) THEN ts - to_minutes(tz::BIGINT) END AS wall_clock
    FROM stored_events
)
SELECT isodow(wall_clock)::INTEGER AS local_weekday, hour(wall_clock)::INTEGER AS local_hour,
       count(is_click) AS clicks, count(is_conversion) AS conversions, count(is_qualified) AS qualified,
       count(is_unqualified) AS unqualified, sum(cost) AS spend, conversions / nullif(clicks, 0) AS conversion_rate
FROM placed GROUP BY 1, 2
