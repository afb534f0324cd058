-- uses: funnel_messages
SELECT job_id, ts, ts::DATE AS dates, hour(ts)::INTEGER AS hours, publisher_id, campaign_id, group_id,
       custom_track, count(*) AS applications
FROM funnel_messages WHERE custom_track <> 'click' GROUP BY ALL
