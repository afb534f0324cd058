-- uses: winning_lines
SELECT * EXCLUDE (line_id, load_date, file_name) FROM winning_lines
