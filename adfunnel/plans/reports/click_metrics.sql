-- uses: funnel_messages as counted_events, funnel_groups
SELECT job_id, ts, ts::DATE AS dates, hour(ts)::INTEGER AS hours, publisher_id, campaign_id, group_id, bid_set,
       clicks, spend_hour
FROM funnel_groups WHERE clicks IS NOT NULL
