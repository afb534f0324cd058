-- The events without their replays.
-- uses: topic_events
WITH kept AS (
    SELECT msg_partition, msg_offset FROM decoded_messages
    QUALIFY create_time IS NULL OR row_number() OVER (
        PARTITION BY create_time, ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
    ) = 1
)
SELECT * FROM topic_events SEMI JOIN kept USING (msg_partition, msg_offset)
