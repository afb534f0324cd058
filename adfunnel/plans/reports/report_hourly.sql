-- uses: hourly_events as counted_events, funnel_groups, job_companies
SELECT job_id, ts, ts::DATE AS dates, hour(ts)::INTEGER AS hours, publisher_id, company_id, campaign_id, group_id,
       coalesce(bid_set, 0) AS bid_set, coalesce(clicks, 0) AS clicks, coalesce(spend_hour, 0) AS spend_hour,
       coalesce(conversion, 0) AS conversion, coalesce(qualified_application, 0) AS qualified_application,
       coalesce(disqualified_application, 0) AS disqualified_application, 'Cassandra' AS sources
FROM funnel_groups LEFT JOIN job_companies USING (job_id)
