-- uses: stored_clicks
WITH hourly AS (
    SELECT publisher_id, date_trunc('hour', ts) AS hour_start, count(*) AS clicks FROM stored_clicks GROUP BY ALL
), looking_back AS (
    SELECT *, hour_start - to_hours(unnest(range(1, 169))) AS earlier
    FROM hourly WHERE clicks >= 10 AND hour_start >= '2024-03-11'
)
SELECT h.publisher_id, h.hour_start, h.clicks, avg(coalesce(b.clicks, 0)) AS baseline_mean,
       stddev_pop(coalesce(b.clicks, 0)) AS baseline_sd
FROM looking_back h LEFT JOIN hourly b ON b.publisher_id = h.publisher_id AND b.hour_start = h.earlier
GROUP BY 1, 2, 3 HAVING h.clicks > baseline_mean + 4 * baseline_sd
