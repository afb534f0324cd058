-- The raw rows that the funnel counts, zero-filled, with what each adds to the counts and the spend.
-- uses: timed_rows
SELECT * REPLACE (
           if(NOT isnan(job_id), job_id, 0) AS job_id,
           if(NOT isnan(publisher_id), publisher_id, 0) AS publisher_id,
           if(NOT isnan(campaign_id), campaign_id, 0) AS campaign_id,
           if(NOT isnan(group_id), group_id, 0) AS group_id
       ),
       CASE WHEN custom_track = 'click' THEN if(NOT isnan(bid), bid, 0) ELSE 0 END AS cost,
       nullif(custom_track = 'click', false) AS is_click,
       nullif(custom_track = 'conversion', false) AS is_conversion,
       nullif(custom_track = 'qualified', false) AS is_qualified,
       nullif(custom_track = 'unqualified', false) AS is_unqualified
FROM timed_rows
WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
