-- uses: timed_rows
WITH counts AS (
    UNPIVOT (SELECT count(*) AS stored_rows, count(COLUMNS(*)) FROM tracking SEMI JOIN timed_rows USING (create_time))
    ON COLUMNS(* EXCLUDE (stored_rows)) INTO NAME column_name VALUE stored_values
), layout AS (
    SELECT column_name, column_type, (row_number() OVER ())::INTEGER AS column_no FROM (DESCRIBE tracking)
)
SELECT column_name, column_no,
       CASE WHEN column_no = 1 THEN 'timeuuid' WHEN column_type = 'DOUBLE' THEN 'double' ELSE 'text' END AS store_type,
       column_no = 1 AS is_key, stored_rows, stored_values
FROM layout JOIN counts USING (column_name)
