-- The raw rows with a valid key, and its time both as `ts` and as `second` since 1970.
-- uses: raw_rows
SELECT * EXCLUDE (ts), make_timestamp(second * 1000000) AS ts
FROM (
    SELECT *, floor((
        TRY_CAST('0x' || create_time[16:18] || create_time[10:13] || create_time[1:8] AS BIGINT) - 122192928000000000
    )::DOUBLE / 1e7)::BIGINT AS second
    FROM raw_rows
    WHERE regexp_full_match(create_time, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}')
)
