"""Sessionization and click-to-conversion joins over a stream of raw tracking rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    session_window,
    unix_seconds,
)

from adfunnel.functions.event_time import time_bucket
from adfunnel.functions.measures import count_track
from adfunnel.operators.events import stored_events, rows_with_event_time
from adfunnel.plans.visitors.sessions import SESSION_GAP_SECONDS
from adfunnel.schemas import CLICK, CONVERSION
from adfunnel.streaming.watermark import WAIT, with_clock


def ended_sessions(
    tracking: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, wait: timedelta = WAIT
) -> DataFrame:
    """Emit each visitor session once event time passes its last event by the gap plus the watermark delay `wait`."""
    events = with_clock(
        rows_with_event_time(tracking.filter(col("uid").isNotNull())), wait
    )
    sessions = events.groupBy(
        "uid", session_window("clock", f"{gap_seconds} seconds")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("event_count"),
        count_track(CLICK),
        count_track(CONVERSION),
    )
    return sessions.drop("session_window")


def click_conversion_pairs(
    tracking: DataFrame, within_seconds: int = 1800, wait: timedelta = WAIT
) -> DataFrame:
    """Join each conversion to every click for the same visitor and job in the preceding `within_seconds`.

    The join key includes a time bucket of that length, and a conversion matches its own bucket and the previous one.
    This spreads a high-volume visitor across tasks and limits comparisons to nearby clicks. The time range in the
    join condition lets Spark evict state for rows that can no longer match.
    """

    def get_bucketed_events(event_type: str) -> DataFrame:
        events = with_clock(
            stored_events(tracking.filter(col("uid").isNotNull()), [event_type]), wait
        )
        return events.withColumn("slot", time_bucket("ts", within_seconds))

    join_keys = ["uid", "job_id", "slot"]
    clicks = get_bucketed_events(CLICK).select(
        *join_keys,
        "publisher_id",
        col("create_time").alias("click_key"),
        col("clock").alias("clicked"),
    )
    conversions = (
        get_bucketed_events(CONVERSION)
        .withColumn("slot", explode(array("slot", col("slot") - 1)))
        .select(
            *join_keys,
            col("create_time").alias("conversion_key"),
            col("clock").alias("applied"),
        )
    )
    click_ts = col("clicked")
    conversion_ts = col("applied")
    in_range = (conversion_ts >= click_ts) & (
        conversion_ts <= click_ts + expr(f"INTERVAL {within_seconds} SECONDS")
    )
    key_conditions = [
        col(f"click.{key}") == col(f"conversion.{key}") for key in join_keys
    ]
    pairs = clicks.alias("click").join(
        conversions.alias("conversion"), [*key_conditions, in_range]
    )
    delay = (unix_seconds(conversion_ts) - unix_seconds(click_ts)).alias(
        "seconds_to_apply"
    )
    return pairs.select(
        "click_key",
        "conversion_key",
        "click.uid",
        "click.job_id",
        "publisher_id",
        delay,
    )
