"""Publisher cost metrics and click spike detection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    sqrt,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from adfunnel.functions.event_time import time_bucket
from adfunnel.functions.measures import funnel_totals
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.keyed import grand_total
from adfunnel.scratch import materialize

HOURS_PER_WEEK = 168


def publisher_costs(tracking: DataFrame) -> DataFrame:
    """Return each publisher's funnel metrics, spend share and cost per click, application and qualified application."""
    totals = materialize(
        stored_events(tracking).groupBy("publisher_id").agg(*funnel_totals())
    )
    divisors = {
        "cost_per_click": "clicks",
        "cost_per_conversion": "conversions",
        "cost_per_qualified": "qualified",
        "spend_share": grand_total(totals, F.sum("spend")),
    }
    return totals.withColumns(
        {name: try_divide("spend", divisor) for name, divisor in divisors.items()}
    )


def hourly_clicks(tracking: DataFrame) -> DataFrame:
    """Count `clicks` per `publisher_id` and `hour` (hours since the Unix epoch)."""
    by_publisher_hour = stored_clicks(tracking).groupBy(
        "publisher_id", time_bucket("ts", 3600).alias("hour")
    )
    return by_publisher_hour.agg(count("*").alias("clicks"))


def click_spikes(
    tracking: DataFrame, first_date: date, min_clicks: int = 10, z_threshold: int = 4
) -> DataFrame:
    """Return the hours from `first_date` onward where a publisher's click z-score exceeds `z_threshold`.

    The baseline is the preceding week; hours without clicks count as zeros without generating rows for them.
    The comparison uses exact integer arithmetic, so rounding errors never flag an hour exactly at the threshold.
    """
    prior_week = (
        Window.partitionBy("publisher_id")
        .orderBy("hour")
        .rangeBetween(-HOURS_PER_WEEK, -1)
    )
    clicks = col("clicks").cast("decimal(15,0)")
    total, sum_squares = (
        zeroifnull(F.sum(value).over(prior_week)) for value in (clicks, clicks * clicks)
    )
    scaled_diff = clicks * HOURS_PER_WEEK - total
    scaled_variance = sum_squares * HOURS_PER_WEEK - total * total
    hourly_stats = hourly_clicks(tracking).select(
        "publisher_id",
        timestamp_seconds(col("hour") * 3600).alias("hour_start"),
        "clicks",
        (total.cast("double") / HOURS_PER_WEEK).alias("baseline_mean"),
        (sqrt(scaled_variance) / HOURS_PER_WEEK).alias("baseline_sd"),
        (
            (scaled_diff > 0)
            & (scaled_diff * scaled_diff > scaled_variance * z_threshold**2)
        ).alias("stands_out"),
    )
    is_spike = (
        col("stands_out")
        & (col("clicks") >= min_clicks)
        & (col("hour_start") >= first_date)
    )
    return hourly_stats.filter(is_spike).drop("stands_out")
