-- uses: topic_events, first_sendings
WITH judged AS (
    SELECT e.campaign_id, e.ts, if(e.custom_track = 'click', e.cost, 0) AS cost, f.ts IS NULL AS is_replay
    FROM topic_events e LEFT JOIN first_sendings f USING (msg_partition, msg_offset)
)
SELECT campaign_id, ts::DATE AS dates, count(*) AS messages, count(*) FILTER (is_replay) AS replays,
       sum(cost) AS spend, coalesce(sum(cost) FILTER (is_replay), 0) AS replayed_spend
FROM judged GROUP BY ALL
