-- uses: timed_rows
WITH sections AS (
    SELECT uid, second, create_time,
           CASE WHEN dl LIKE 'http://%' OR dl LIKE 'https://%'
                THEN '/' || split_part(split_part(split_part(dl, '#', 1), '?', 1), '/', 4)
                ELSE '(unknown)' END AS from_section
    FROM timed_rows WHERE uid IS NOT NULL
), steps AS (
    SELECT from_section,
           CASE WHEN lead(second) OVER visit - second <= 1800 THEN lead(from_section) OVER visit
                ELSE '(exit)' END AS to_section
    FROM sections WINDOW visit AS (PARTITION BY uid ORDER BY second, create_time)
)
SELECT from_section, to_section, count(*) AS moves, moves / sum(moves) OVER (PARTITION BY from_section) AS share
FROM steps WHERE from_section <> to_section GROUP BY 1, 2
