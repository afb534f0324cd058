-- uses: decoded_messages
SELECT msg_partition, msg_offset, appended_at, CASE
           WHEN ts IS NULL AND custom_track IS NULL
                AND coalesce(job_id, bid, campaign_id, group_id, publisher_id) IS NULL THEN 'unreadable'
           WHEN job_id IS NULL THEN 'no_job'
           WHEN coalesce(custom_track, '') NOT IN ('click', 'conversion', 'qualified', 'unqualified')
               THEN 'other_track'
           WHEN ts IS NULL THEN 'no_time'
       END AS reason
FROM decoded_messages WHERE reason IS NOT NULL
