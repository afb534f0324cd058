-- The last export line of each key.
-- uses: parsed_lines
SELECT * FROM parsed_lines
QUALIFY row_number() OVER (PARTITION BY create_time ORDER BY load_date DESC, line_id DESC) = 1
