"""Real-time spend monitoring: sliding-window totals per publisher and budget alerts per campaign."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    to_date,
    window,
)
from pyspark.sql.types import StructType

from adfunnel.operators.events import topic_events
from adfunnel.schemas import CLICK
from adfunnel.scratch import materialize
from adfunnel.sources.append_table import AppendTable
from adfunnel.sources.versioned_table import Batch, VersionedTable, distinct_dates
from adfunnel.streaming.runtime import StreamJob, StreamSettings, for_each_batch
from adfunnel.streaming.watermark import WAIT, duration, event_time, with_clock

DEFAULT_THRESHOLDS = (10, 100, 1000)

_ALERT_SCHEMA = "campaign_id double, dates date, threshold int, reached_ts timestamp, spend double, clicks bigint"


def sliding_spend(
    messages: DataFrame,
    window_size: timedelta = timedelta(hours=1),
    slide_interval: timedelta = timedelta(minutes=15),
    watermark_delay: timedelta = WAIT,
) -> DataFrame:
    """Emit each publisher's clicks, spend and maximum bid per sliding window, once the window has closed."""
    clicks = with_clock(topic_events(messages, [CLICK]), watermark_delay)
    windows = clicks.groupBy(
        "publisher_id", window("clock", duration(window_size), duration(slide_interval))
    ).agg(
        count("*").alias("clicks"),
        F.sum("bid").alias("spend"),
        F.max("bid").alias("max_bid"),
    )
    bounds = [
        event_time(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return windows.select("publisher_id", *bounds, "clicks", "spend", "max_bid")


class SpendAlerts:
    """Emits an alert for the second in which a campaign's daily spend first reaches a threshold.

    Alerts must not wait for a watermark, and traffic may be skewed towards one campaign. Each batch is therefore
    pre-aggregated by campaign and second (at most 86,400 rows per campaign per day) and added to a stored table of
    running totals. An out-of-order click is counted from the batch in which it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
    ):
        self.alerts = AppendTable(
            spark, f"{path}/alerts", StructType.fromDDL(_ALERT_SCHEMA)
        )
        self.totals = VersionedTable(spark, f"{path}/totals", "dates")
        self.thresholds = list(thresholds)

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamJob:
        return for_each_batch(messages, self._advance, settings)

    def _advance(self, messages: DataFrame, batch: Batch) -> None:
        if self.totals.has(batch):
            return
        per_second = topic_events(messages, [CLICK]).groupBy(
            "campaign_id", to_date("ts").alias("dates"), "ts"
        )
        increments = materialize(
            per_second.agg(F.sum("bid").alias("spend"), count("*").alias("clicks"))
        )
        dates = distinct_dates(increments, "dates")
        increments = increments.withColumn("peak", lit(None).cast("double"))
        if self.totals.exists():
            # Stored totals have a null ts, so they sort first within each campaign and date.
            increments = increments.unionByName(
                self.totals.read(dates), allowMissingColumns=True
            )
        running_totals = _running_spend(increments)
        self.alerts.append(self._crossings(running_totals), str(batch))
        self.totals.replace(_day_totals(running_totals), dates, batch)

    def _crossings(self, running_totals: DataFrame) -> DataFrame:
        threshold = col("threshold")
        already_reached = coalesce(col("peak_before") >= threshold, lit(False))
        return (
            running_totals.withColumn("threshold", explode(lit(self.thresholds)))
            .filter(
                col("ts").isNotNull() & (col("level") >= threshold) & ~already_reached
            )
            .withColumns(
                {
                    "reached_ts": col("ts"),
                    "spend": col("level"),
                    "clicks": col("clicks_so_far"),
                }
            )
        )


def _running_spend(increments: DataFrame) -> DataFrame:
    """Add cumulative spend (`level`) and its previous peak, tracked separately because bids can be negative."""
    daily_window = Window.partitionBy("campaign_id", "dates").orderBy("ts")
    return (
        increments.withColumn("level", F.round(F.sum("spend").over(daily_window), 6))
        .withColumn("clicks_so_far", F.sum("clicks").over(daily_window))
        .withColumn("peak", greatest("peak", "level"))
        .withColumn(
            "peak_before",
            F.max("peak").over(daily_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )


def _day_totals(running_totals: DataFrame) -> DataFrame:
    return running_totals.groupBy("campaign_id", "dates").agg(
        F.sum("spend").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.max("peak").alias("peak"),
    )
