-- uses: parsed_lines, winning_lines, tracking_csv_import
WITH variants AS (
    SELECT * EXCLUDE (line_id, load_date, file_name), count(*) AS n FROM parsed_lines GROUP BY ALL
), counted AS (
    SELECT create_time, sum(n)::BIGINT AS line_count, count(*) AS variants FROM variants GROUP BY ALL
), unchanged AS (
    SELECT * FROM tracking_csv_import INTERSECT SELECT * FROM tracking
)
SELECT create_time, line_count, variants, line_id AS winning_line_id,
       CASE WHEN create_time NOT IN (SELECT create_time FROM tracking) THEN 'insert'
            WHEN create_time IN (SELECT create_time FROM unchanged) THEN 'none' ELSE 'update' END AS effect
FROM counted JOIN winning_lines USING (create_time)
WHERE line_count > 1 OR create_time IN (SELECT create_time FROM tracking)
