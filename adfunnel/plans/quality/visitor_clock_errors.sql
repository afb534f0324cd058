-- uses: timed_rows
WITH compared AS (
    SELECT e.md, e.bn, e.ts,
           coalesce(TRY_CAST(t.ts AS TIMESTAMP), epoch_ms(TRY_CAST(regexp_extract(t.ts, '^\d{13}$') AS BIGINT)))
               AS claimed,
           floor(epoch(claimed)) - e.second AS error
    FROM timed_rows e JOIN tracking t USING (create_time)
)
SELECT CASE lower(trim(md, ' ')) WHEN 'true' THEN 'mobile' WHEN 'false' THEN 'desktop' ELSE 'unknown' END AS device,
       coalesce(nullif(lower(split_part(trim(bn, ' '), ' ', 1)), ''), 'unknown') AS browser,
       count(*) AS event_count, count(*) - count(claimed) AS unreadable, count(*) FILTER (error > 60) AS ahead,
       count(*) FILTER (error < -60) AS behind, count(*) FILTER (claimed::DATE <> ts::DATE) AS wrong_date
FROM compared GROUP BY 1, 2
