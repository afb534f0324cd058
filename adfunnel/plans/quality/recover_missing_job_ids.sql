-- uses: job_companies
WITH jobless AS (
    SELECT create_time, custom_track, TRY_CAST(regexp_extract(
        json_extract_string(CASE WHEN json_valid(ed) THEN ed END, '$.jobId'), '^[0-9]{1,15}$'
    ) AS BIGINT) AS recovered_job_id
    FROM tracking WHERE job_id IS NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
SELECT jobless.*, company_id FROM jobless LEFT JOIN job_companies ON job_id = recovered_job_id
