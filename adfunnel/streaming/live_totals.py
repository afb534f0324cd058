"""Streaming hourly totals per job that accept arbitrarily late messages.

Without a watermark, Spark's state store would grow unbounded, so the target table holds the state instead. Each batch
reads and rewrites only the affected date partitions, and its batch ID is recorded in the same commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_trunc, to_date

from adfunnel.functions.measures import TOTAL_COLUMNS, funnel_totals, sum_columns
from adfunnel.operators.events import topic_events
from adfunnel.schemas import TOPIC
from adfunnel.sources.append_table import empty_frame
from adfunnel.sources.versioned_table import Batch, VersionedTable
from adfunnel.streaming.runtime import StreamJob, StreamSettings, for_each_batch


def _hourly_totals(messages: DataFrame) -> DataFrame:
    by_job_hour = topic_events(messages).groupBy(
        "job_id", date_trunc("hour", "ts").alias("hour_start")
    )
    return by_job_hour.agg(*funnel_totals()).withColumn("dates", to_date("hour_start"))


def _merge_totals(stored: DataFrame, increments: DataFrame) -> DataFrame:
    return (
        stored.union(increments)
        .groupBy("job_id", "hour_start", "dates")
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )


def start_hourly_totals(
    messages: DataFrame, table: VersionedTable, settings: StreamSettings
) -> StreamJob:
    """Incrementally update funnel totals per `job_id` and `hour_start` in `table`, which is partitioned by `dates`."""

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not table.has(batch):
            table.merge(_hourly_totals(batch_df), _merge_totals, batch)

    table.create(_hourly_totals(empty_frame(table.spark, TOPIC)))
    return for_each_batch(messages, merge_batch, settings)
