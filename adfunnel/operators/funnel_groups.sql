-- The funnel of `counted_events`, stated as one aggregate per track and full joins between them.
WITH tracks AS (
    SELECT job_id, ts, publisher_id, campaign_id, group_id, custom_track, count(*) AS n, sum(cost) AS cost
    FROM counted_events GROUP BY ALL
)
SELECT job_id, ts, publisher_id, campaign_id, group_id,
       coalesce(round(TRY_CAST(round(c.cost / c.n, 6) AS DECIMAL(18, 6)), 2)::DOUBLE, c.cost / c.n) AS bid_set,
       c.n AS clicks, c.cost AS spend_hour, a.n AS conversion, q.n AS qualified_application,
       u.n AS disqualified_application
FROM (FROM tracks WHERE custom_track = 'click') c
FULL JOIN (FROM tracks WHERE custom_track = 'conversion') a USING (job_id, ts, publisher_id, campaign_id, group_id)
FULL JOIN (FROM tracks WHERE custom_track = 'qualified') q USING (job_id, ts, publisher_id, campaign_id, group_id)
FULL JOIN (FROM tracks WHERE custom_track = 'unqualified') u USING (job_id, ts, publisher_id, campaign_id, group_id)
