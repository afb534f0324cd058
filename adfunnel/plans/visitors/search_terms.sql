-- uses: timed_rows
WITH searches AS (
    SELECT uid, second, list_filter(
        string_split(regexp_extract(split_part(dl, '#', 1), '(?s)^[^?]*/search\?(.*)', 1), '&'),
        lambda parameter: split_part(parameter, '=', 1) = 'q'
    )[1][3:] AS encoded
    FROM timed_rows
), as_bytes AS (
    SELECT uid, second, unhex(array_to_string(list_transform(
        regexp_extract_all(replace(encoded, '+', ' '), '%[0-9a-fA-F]{2}|[^%]+'),
        lambda piece: CASE WHEN piece[1] = '%' THEN piece[2:] ELSE hex(piece) END
    ), '')) AS bytes
    FROM searches WHERE regexp_full_match(encoded, '(%[0-9a-fA-F]{2}|[^%])+')
), terms AS (
    SELECT uid, trim(regexp_replace(lower(decode(bytes, 'replace')), ' +', ' ', 'g'), ' ') AS term, EXISTS (
        SELECT 1 FROM timed_rows t
        WHERE custom_track = 'conversion' AND t.uid = s.uid AND t.second - s.second BETWEEN 0 AND 1800
    ) AS converted
    FROM as_bytes s
)
SELECT term, count(*) AS searches, count(DISTINCT uid) AS visitors, count(*) FILTER (converted) AS converted_searches
FROM terms WHERE term <> '' GROUP BY term
