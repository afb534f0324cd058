-- The raw event table, unless a query puts other rows in its place.
-- Doubles pass through text: Parquet statistics leave NaN out, and DuckDB would conclude that there is none.
SELECT * REPLACE (
    job_id::VARCHAR::DOUBLE AS job_id, publisher_id::VARCHAR::DOUBLE AS publisher_id,
    campaign_id::VARCHAR::DOUBLE AS campaign_id, group_id::VARCHAR::DOUBLE AS group_id,
    bid::VARCHAR::DOUBLE AS bid, tz::VARCHAR::DOUBLE AS tz
)
FROM tracking
