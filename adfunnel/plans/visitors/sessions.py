"""Visitor sessionization and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    lag,
    min_by,
    struct,
    trunc,
    unix_seconds,
)

from adfunnel.functions.event_time import time_bucket
from adfunnel.functions.measures import count_track, sum_columns
from adfunnel.operators.events import rows_with_event_time
from adfunnel.schemas import CLICK, CONVERSION

# Maximum inactivity gap within a session.
SESSION_GAP_SECONDS = 1800


def sessionize(
    tracking_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each visitor's sessions, numbered chronologically, with landing page, clicks and conversions.

    Events in the same `gap_seconds` time bucket always belong to one session, so they are pre-aggregated. The
    window that detects session boundaries then sees only one row per bucket, even for the most active visitor.
    """
    buckets_df = (
        rows_with_event_time(tracking_df.filter(col("uid").isNotNull()))
        .groupBy("uid", time_bucket("ts", gap_seconds))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("event_count"),
            count_track(CLICK),
            count_track(CONVERSION),
            min_by("dl", struct("ts", "create_time")).alias("landing_page"),
        )
    )
    visitor_window = Window.partitionBy("uid").orderBy("first_ts")
    idle_seconds = unix_seconds("first_ts") - unix_seconds(
        lag("last_ts").over(visitor_window)
    )
    return (
        buckets_df.withColumn("after_break", idle_seconds > gap_seconds)
        .withColumn("session_no", count_if("after_break").over(visitor_window) + 1)
        .groupBy("uid", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *sum_columns("event_count", "clicks", "conversions"),
            min_by("landing_page", "first_ts").alias("landing_page"),
        )
    )


def weekly_retention(tracking_df: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping visitors into cohorts by first active week. Weeks start on Monday."""
    activity_df = rows_with_event_time(
        tracking_df.filter(col("uid").isNotNull())
    ).select("uid", trunc("ts", "week").alias("week"))
    cohorts_df = activity_df.distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("uid"))
    )
    week_offset = (date_diff("week", "cohort_week") / 7).cast("int")
    return (
        cohorts_df.groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )
