"""Rule-based detection of invalid clicks that advertisers should not pay for."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from adfunnel.functions.measures import click_spend
from adfunnel.operators.events import stored_clicks
from adfunnel.operators.keyed import join_lookup
from adfunnel.operators.sequences import with_previous_visitor_event
from adfunnel.scratch import materialize

REPEAT_WINDOW_SECONDS = 10


def flag_repeat_clicks(
    clicks: DataFrame, window_seconds: int = REPEAT_WINDOW_SECONDS
) -> DataFrame:
    """Add `is_repeat`: whether the click is within `window_seconds` of the visitor's previous one on the same job."""
    elapsed = unix_seconds("ts") - unix_seconds("previous.ts")
    lagged = with_previous_visitor_event(clicks, ["ts"], "job_id")
    return lagged.withColumn(
        "is_repeat", (elapsed <= window_seconds).eqNullSafe(True)
    ).drop("previous")


def repeated_clicks(
    tracking: DataFrame, window_seconds: int = REPEAT_WINDOW_SECONDS
) -> DataFrame:
    """Return click counts and spend per publisher and day, both in total and for repeat clicks."""
    clicks = stored_clicks(tracking).select(
        "uid", "job_id", "ts", "create_time", "publisher_id", "bid"
    )
    is_repeat = col("is_repeat")
    return (
        flag_repeat_clicks(clicks, window_seconds)
        .groupBy("publisher_id", to_date("ts").alias("dates"))
        .agg(
            count("*").alias("clicks"),
            F.sum("bid").alias("spend"),
            count_if(is_repeat).alias("repeat_clicks"),
            F.sum(when(is_repeat, col("bid")).otherwise(0.0)).alias("repeat_spend"),
        )
    )


def detect_click_floods(
    tracking: DataFrame, min_clicks: int = 20, window_seconds: int = 60
) -> DataFrame:
    """Return the peak and totals of visitors with at least `min_clicks` in any sliding window of `window_seconds`.

    Clicks are counted per second and split into buckets sixty windows long to bound partition size. Rows near
    the end of a bucket are replicated into the next, so every window is fully contained in one bucket.
    """
    clicks = stored_clicks(tracking.filter(col("uid").isNotNull()))
    totals = clicks.groupBy("uid").agg(
        count("*").alias("clicks"),
        click_spend(),
        count_distinct("job_id").alias("jobs_clicked"),
    )
    candidates = materialize(totals.filter(col("clicks") >= min_clicks))
    second = col("second")
    bucket_seconds = 60 * window_seconds
    bucket = floor(second / bucket_seconds)
    last_bucket = floor((second + window_seconds - 1) / bucket_seconds)
    sliding_window = (
        Window.partitionBy("uid", "slice")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    peaks = (
        join_lookup(clicks, candidates.select("uid"), ["uid"], "left_semi")
        .groupBy("uid", unix_seconds("ts").alias("second"))
        .count()
        .withColumn("slice", explode(sequence(bucket, last_bucket)))
        .withColumn("recent", F.sum("count").over(sliding_window))
        .filter((col("slice") == bucket) & (col("recent") >= min_clicks))
        .groupBy("uid")
        .agg(
            F.max("recent").alias("peak_clicks"),
            timestamp_seconds(max_by(second, struct("recent", -second))).alias(
                "peak_ts"
            ),
        )
    )
    return peaks.join(candidates, "uid")
