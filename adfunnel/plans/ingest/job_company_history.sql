WITH owners AS (
    SELECT id, NULL::TIMESTAMP AS valid_from, min(company_id) AS company_id FROM jobs GROUP BY id
    UNION ALL
    SELECT id, changed_at, CASE WHEN op <> 'delete' THEN company_id END FROM job_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), handovers AS (
    SELECT * FROM owners WHERE id IS NOT NULL
    QUALIFY company_id IS DISTINCT FROM lag(company_id) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to, company_id
FROM handovers
QUALIFY company_id IS NOT NULL
