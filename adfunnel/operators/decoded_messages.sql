-- Every message with its decoded members.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS object FROM texts
), members AS (
    SELECT *, list_transform(
        json_extract(object, ['$.job_id', '$.bid', '$.campaign_id', '$.group_id', '$.publisher_id']),
        lambda member: TRY_CAST(replace(member::VARCHAR, '"NaN"', 'NaN') AS DOUBLE)
    ) AS numbers
    FROM objects
)
SELECT msg_partition, msg_offset, appended_at, try_strptime(object ->> '$.ts', '%Y-%m-%d %H:%M:%S') AS ts,
       numbers[1] AS job_id, object ->> '$.custom_track' AS custom_track, numbers[2] AS bid,
       numbers[3] AS campaign_id, numbers[4] AS group_id, numbers[5] AS publisher_id,
       object ->> '$.create_time' AS create_time
FROM members
