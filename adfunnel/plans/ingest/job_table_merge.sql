-- uses: edited_jobs
SELECT * FROM edited_jobs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY company_id NULLS LAST, title NULLS LAST) = 1
