-- Each funnel group once per row of its job.
-- uses: funnel_groups, job_rows
SELECT job_id, ts, ts::DATE AS dates, hour(ts)::INTEGER AS hours, publisher_id, company_id, campaign_id, group_id,
       bid_set, clicks, spend_hour, conversion, qualified_application, disqualified_application,
       'Cassandra' AS sources
FROM funnel_groups LEFT JOIN job_rows ON id = job_id
