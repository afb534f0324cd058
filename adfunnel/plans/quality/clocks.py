"""Measure client clock skew to assess the reliability of the tracker's `ts` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    regexp_extract,
    timestamp_millis,
    to_date,
    unix_seconds,
)

from adfunnel.functions.event_time import parse_time
from adfunnel.functions.web import browser_family, device_kind
from adfunnel.operators.events import rows_with_event_time


def _parse_client_time(raw_ts: Column) -> Column:
    """Parse a client timestamp, which browsers send as either a datetime string or epoch milliseconds."""
    epoch_millis = regexp_extract(raw_ts, r"\A\d{13}\z", 0).try_cast("long")
    return coalesce(parse_time(raw_ts), timestamp_millis(epoch_millis))


def clock_errors(tracking: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count events per device and browser whose client timestamp is unparseable, skewed, or on the wrong UTC date."""
    events = rows_with_event_time(
        tracking.withColumn("claimed", _parse_client_time(col("ts")))
    )
    skew_seconds = unix_seconds("claimed") - unix_seconds("ts")
    return events.groupBy(
        device_kind(col("md")).alias("device"),
        browser_family(col("bn")).alias("browser"),
    ).agg(
        count("*").alias("event_count"),
        count_if(skew_seconds.isNull()).alias("unreadable"),
        count_if(skew_seconds > tolerance_seconds).alias("ahead"),
        count_if(skew_seconds < -tolerance_seconds).alias("behind"),
        count_if(to_date("claimed") != to_date("ts")).alias("wrong_date"),
    )
