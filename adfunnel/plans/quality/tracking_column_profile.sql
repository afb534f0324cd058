-- uses: raw_rows
WITH numbers AS (
    SELECT column_name, cell, CASE WHEN NOT isnan(cell) THEN cell END AS kept
    FROM (SELECT bid, campaign_id, cd, ev, group_id, job_id, publisher_id, tz, v FROM raw_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT column_name, cell, CASE WHEN replace(cell, ' ', '') <> '' THEN cell END AS kept
    FROM (SELECT * EXCLUDE (bid, campaign_id, cd, ev, group_id, job_id, publisher_id, tz, v) FROM raw_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(cell) AS null_count, count(cell) - count(kept) AS void_count,
       count(DISTINCT kept) AS distinct_count, min(kept) AS min_value, max(kept) AS max_value,
       NULL::INTEGER AS max_length
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, count(*) - count(cell), count(cell) - count(kept), count(DISTINCT kept), NULL, NULL,
       max(length(kept))::INTEGER
FROM texts GROUP BY column_name
UNION ALL
SELECT column_name, 0, 0, 0, NULL, NULL, NULL FROM (DESCRIBE tracking) WHERE NOT EXISTS (FROM tracking)
