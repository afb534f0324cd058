-- The rows of the job file.
SELECT TRY_CAST(regexp_extract(cells[1], '^[+-]?\d+$') AS BIGINT) AS id,
       TRY_CAST(regexp_extract(cells[2], '^[+-]?\d+$') AS INTEGER) AS company_id,
       cells[3] AS title, cells[4] AS category, cells[5] AS city, cells[6] AS description
FROM (
    SELECT list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cells
    FROM job_csv
    WHERE record_text NOT IN ('', 'id,company_id,title,category,city,description')
)
