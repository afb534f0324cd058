-- uses: stored_clicks
WITH daily AS (
    SELECT campaign_id, ts::DATE AS dates, count(*) AS clicks, sum(cost) AS spend FROM stored_clicks GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.spend) FILTER (e.dates = d.dates - 1), 0) AS previous_day_spend,
       sum(e.spend) FILTER (e.dates >= d.dates - 6) AS spend_7_days, sum(e.spend) AS running_spend
FROM daily d JOIN daily e ON e.campaign_id = d.campaign_id AND e.dates <= d.dates GROUP BY ALL
