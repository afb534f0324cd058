-- uses: parsed_jobs
SELECT * FROM parsed_jobs
