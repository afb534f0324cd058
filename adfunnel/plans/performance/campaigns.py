"""Campaign rollups, spend trends and bid history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from adfunnel.functions.measures import click_spend, funnel_totals
from adfunnel.operators.events import priced_clicks, stored_clicks, stored_events
from adfunnel.operators.sequences import Sequences
from adfunnel.scratch import materialize_as_table


def hierarchy_totals(tracking: DataFrame) -> DataFrame:
    """Roll up funnel metrics and exact distinct visitors at job, ad group, campaign and total `grain`."""
    grain = (
        when(grouping("campaign_id") == 1, "total")
        .when(grouping("group_id") == 1, "campaign")
        .when(grouping("job_id") == 1, "group")
        .otherwise("job")
    )
    rollup = stored_events(tracking).rollup("campaign_id", "group_id", "job_id")
    totals = rollup.agg(
        *funnel_totals(), count_distinct("uid").alias("visitors"), grain.alias("grain")
    )
    return totals.select("grain", *totals.columns[:-1])


def spend_trend(tracking: DataFrame) -> DataFrame:
    """Return daily, previous-day, trailing 7-calendar-day and cumulative spend per campaign."""
    by_campaign_date = stored_clicks(tracking).groupBy(
        "campaign_id", to_date("ts").alias("dates")
    )
    window = Window.partitionBy("campaign_id").orderBy("day")
    frames = {
        "previous_day_spend": (-1, -1),
        "spend_7_days": (-6, 0),
        "running_spend": (Window.unboundedPreceding, 0),
    }
    trend = {
        name: zeroifnull(F.sum("spend").over(window.rangeBetween(*frame)))
        for name, frame in frames.items()
    }
    daily_totals = by_campaign_date.agg(count("*").alias("clicks"), click_spend())
    return (
        daily_totals.withColumn("day", unix_date("dates"))
        .withColumns(trend)
        .drop("day")
    )


def constant_bid_periods(tracking: DataFrame) -> DataFrame:
    """Group consecutive clicks with the same bid into periods per job and publisher, numbered chronologically."""
    sequences = Sequences.of_events("job_id", "publisher_id", slice_seconds=5)
    clicks = priced_clicks(tracking).select(
        "job_id", "publisher_id", "ts", "create_time", "bid"
    )
    regular, skewed = sequences.split_by_length(materialize_as_table(clicks))
    return _aggregate_bid_periods(regular, sequences.uncut()).union(
        _aggregate_bid_periods(skewed, sequences)
    )


def _aggregate_bid_periods(clicks: DataFrame, sequences: Sequences) -> DataFrame:
    is_period_start = ~col("bid").eqNullSafe(col("previous.bid"))
    flagged = sequences.with_previous(clicks, "bid").withColumn(
        "opens", is_period_start.cast("long")
    )
    return (
        sequences.with_running(flagged, F.sum, period_no="opens")
        .groupBy("job_id", "publisher_id", "period_no", "bid")
        .agg(
            F.max(when(is_period_start, col("previous.bid"))).alias("previous_bid"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("clicks"),
        )
    )
