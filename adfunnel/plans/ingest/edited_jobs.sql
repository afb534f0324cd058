-- The job table after each id's last edit has replaced or deleted its rows.
SELECT id, company_id, title FROM jobs ANTI JOIN job_changes USING (id)
UNION ALL
SELECT id, company_id, title FROM job_changes WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
