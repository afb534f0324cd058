-- The cells of each export line that holds a row, as text (null if empty) and, where readable, as numbers.
SELECT line_id, load_date, file_name, line_no, cells,
       list_transform(cells, lambda cell: TRY_CAST(
           regexp_extract(cell, '^ *[+-]?([0-9.]+([eE][+-]?[0-9]+)?|NaN|Inf|Infinity) *$') AS DOUBLE
       )) AS numbers,
       coalesce(regexp_full_match(cells[2], '(?i)[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}'),
                false) AS has_valid_key
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '\"', '"') ELSE cell END, '')
    ) AS cells
    FROM tracking_csv
    WHERE line_no <> 0 AND line_text <> ''
)
