-- uses: stored_events, stored_clicks
WITH placed AS (
    SELECT cost, TRY_CAST(regexp_extract(
        json_extract_string(CASE WHEN json_valid(ed) THEN ed END, '$.position'), '^[0-9]{1,15}$'
    ) AS BIGINT) AS position, EXISTS (
        SELECT 1 FROM stored_events a
        WHERE is_conversion AND a.uid = c.uid AND a.job_id = c.job_id AND a.second - c.second BETWEEN 0 AND 3600
    ) AS converted
    FROM stored_clicks c
)
SELECT position, count(*) AS clicks, sum(cost) AS spend, count(*) FILTER (converted) AS converted_clicks,
       converted_clicks / clicks AS conversion_rate
FROM placed GROUP BY position
