"""Funnel metrics by traffic source, device, browser, ad position and local time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    try_divide,
    weekday,
)

from adfunnel.functions.measures import click_spend, count_track, funnel_totals
from adfunnel.functions.web import (
    browser_family,
    clean_tag,
    detail_number,
    device_kind,
    local_time,
    referrer_host,
)
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.keyed import grand_total
from adfunnel.operators.sequences import with_follow_up_flag
from adfunnel.schemas import CLICK, CONVERSION
from adfunnel.scratch import materialize


def funnel_by_local_hour(tracking: DataFrame) -> DataFrame:
    """Return funnel metrics per local weekday (1 is Monday) and hour; both are null if the time zone is unknown."""
    local_ts = local_time(col("ts"), col("tz"))
    by_weekday_hour = stored_events(tracking).groupBy(
        (weekday(local_ts) + 1).alias("local_weekday"),
        hour(local_ts).alias("local_hour"),
    )
    return by_weekday_hour.agg(*funnel_totals()).withColumn(
        "conversion_rate", try_divide("conversions", "clicks")
    )


def funnel_by_tags(tracking: DataFrame) -> DataFrame:
    """Return funnel metrics and distinct visitors per normalized UTM source, medium and campaign."""
    tags = [
        clean_tag(col(name)).alias(name)
        for name in ("utm_source", "utm_medium", "utm_campaign")
    ]
    totals = (
        stored_events(tracking)
        .groupBy(*tags)
        .agg(*funnel_totals(), count_distinct("uid").alias("visitors"))
    )
    return totals.withColumn("cost_per_conversion", try_divide("spend", "conversions"))


def funnel_by_device(tracking: DataFrame) -> DataFrame:
    """Return funnel metrics per device and browser; `rate_index` is the conversion rate divided by the overall rate."""
    by_device_browser = stored_events(tracking).groupBy(
        device_kind(col("md")).alias("device"),
        browser_family(col("bn")).alias("browser"),
    )
    totals = materialize(by_device_browser.agg(*funnel_totals()))
    rate = try_divide("conversions", "clicks")
    overall_rate = grand_total(
        totals, try_divide(F.sum("conversions"), F.sum("clicks"))
    )
    return totals.withColumns(
        {"conversion_rate": rate, "rate_index": try_divide(rate, overall_rate)}
    )


def performance_by_position(
    tracking: DataFrame, attribution_window_seconds: int = 3600
) -> DataFrame:
    """Return clicks, spend and converted clicks per ad position in the result list (null if unknown)."""
    position = detail_number(col("ed"), "position").alias("position")
    clicks = stored_clicks(tracking).select(
        "uid", "job_id", "ts", "custom_track", "bid", position
    )
    conversions = stored_events(tracking, [CONVERSION])
    return (
        with_follow_up_flag(
            clicks,
            conversions,
            ["uid", "job_id"],
            attribution_window_seconds,
            "converted",
        )
        .groupBy("position")
        .agg(
            count_track(CLICK),
            click_spend(),
            count_if("converted").alias("converted_clicks"),
        )
        .withColumn("conversion_rate", col("converted_clicks") / col("clicks"))
    )


def traffic_by_referrer(tracking: DataFrame) -> DataFrame:
    """Count events, distinct visitors, clicks and conversions per referrer host, including events without a job."""
    return tracking.groupBy(referrer_host(col("rl")).alias("host")).agg(
        count("*").alias("event_count"),
        count_distinct("uid").alias("visitors"),
        count_track(CLICK),
        count_track(CONVERSION),
    )
