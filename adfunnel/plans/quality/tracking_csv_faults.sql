-- uses: export_cells
WITH checked AS (
    SELECT *, unnest([
        CASE WHEN cells[2] IS NULL THEN 'missing_key' WHEN NOT has_valid_key THEN 'bad_key' END,
        CASE WHEN len(cells) < 30 THEN 'too_few_cells' WHEN len(cells) > 30 THEN 'too_many_cells' END,
        CASE WHEN (cells[1] IS NOT NULL AND TRY_CAST(regexp_extract(cells[1], '^[+-]?\d+$') AS INTEGER) IS NULL)
               OR len(list_filter([3, 5, 6, 12, 13, 15, 17, 21, 29],
                                  lambda n: cells[n] IS NOT NULL AND numbers[n] IS NULL)) > 0
             THEN 'bad_number' END
    ]) AS fault
    FROM export_cells
)
SELECT line_id, fault, file_name, line_no, NOT has_valid_key AS rejected FROM checked WHERE fault IS NOT NULL
