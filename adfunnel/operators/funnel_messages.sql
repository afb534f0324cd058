-- The messages with a job and a funnel track, zero-filled, with or without a time.
-- uses: decoded_messages
SELECT * REPLACE (
           if(NOT isnan(job_id), job_id, 0) AS job_id,
           if(NOT isnan(publisher_id), publisher_id, 0) AS publisher_id,
           if(NOT isnan(campaign_id), campaign_id, 0) AS campaign_id,
           if(NOT isnan(group_id), group_id, 0) AS group_id
       ),
       if(NOT isnan(bid), bid, 0) AS cost
FROM decoded_messages
WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
