WITH parsed AS (
    SELECT *, regexp_extract(lower(rl), '^https?://(?:www\.)?([^/?#:]*)', 1) AS name FROM tracking
)
SELECT CASE WHEN coalesce(rl, '') = '' THEN '(direct)' WHEN name = '' THEN '(other)' ELSE name END AS host,
       count(*) AS event_count, count(DISTINCT uid) AS visitors, count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions
FROM parsed GROUP BY 1
