"""Replay an archived table through a streaming job in chunks ("deliveries"), for backtests and crash recovery tests."""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    lit,
    percentile_approx,
    size,
    to_timestamp,
    transform,
    unix_seconds,
)

from adfunnel.operators.events import usable_messages
from adfunnel.scratch import new_scratch_path
from adfunnel.sources.append_table import BatchTarget
from adfunnel.sources.files import Folder
from adfunnel.sources.tables import stream_parquet
from adfunnel.streaming.runtime import StreamJob
from adfunnel.streaming.watermark import event_time

_log = logging.getLogger(__name__)


def quantile_time_buckets(
    df: DataFrame, ts: Column, num_buckets: int = 3, sized_by: Column | None = None
) -> Column:
    """Assign rows to consecutive `ts` buckets with roughly equal row counts. Null timestamps go in the first bucket.

    Pass `sized_by` to derive the boundaries from a similar timestamp that is cheaper to compute.
    """
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    epoch_seconds = unix_seconds(ts if sized_by is None else sized_by)
    bounds = (
        df.select(percentile_approx(epoch_seconds, quantiles, 100)).first()[0] or []
    )
    bucket_ids = transform(
        array(unix_seconds(ts)),
        lambda seconds: size(
            F.filter(lit(bounds).cast("array<long>"), lambda bound: bound < seconds)
        ),
    )
    return format_string("%06d", bucket_ids[0])


class Replay:
    """Stages `df` and releases it to `stream` one `delivery` partition at a time, in lexicographic order."""

    def __init__(self, df: DataFrame, delivery: Column):
        spark = df.sparkSession
        root = new_scratch_path(spark, "replay")
        self._held = Folder(spark, f"{root}/held")
        self._released = Folder(spark, f"{root}/released")
        df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            self._held.path
        )
        self._released.create()
        self.stream = stream_parquet(spark, self._released.path, df.schema)

    def pending(self) -> list[str]:
        """Return the deliveries that have not been released yet."""
        return [name.removeprefix("delivery=") for name in self._held.names()]

    def deliver(self, job: StreamJob, delivery: str) -> None:
        """Release a delivery, if it has any rows, and block until `job` has processed it."""
        partition_name = f"delivery={delivery}"
        if self._held.has(partition_name):
            self._released.move_in(self._held.child(partition_name), partition_name)
        job.catch_up()

    def run(self, job: StreamJob) -> None:
        """Wait for `job` to process previously released input, replay the remaining deliveries, then stop it."""
        with job:
            job.catch_up()
            for delivery in self.pending():
                self.deliver(job, delivery)

    def run_and_log_drops(self, job: StreamJob, log_folder: Folder) -> None:
        """Like `run`, for a funnel aggregation over topic messages. Logs each delivery's input count and the number of
        messages and groups dropped as late, and writes these metrics to `log_folder` as one JSON file per delivery.
        """
        with job:
            for delivery in self.pending():
                self.deliver(job, delivery)
                batches = job.new_progress()
                late_batches = [batch for batch in batches if batch.late_groups]
                metrics = {
                    "delivery": delivery,
                    "input_rows": sum(batch.input_rows for batch in batches),
                    "late_messages": (
                        self._count_behind(delivery, late_batches[0].watermark)
                        if late_batches
                        else 0
                    ),
                    "late_groups": sum(batch.late_groups for batch in late_batches),
                }
                log_folder.add_text(f"{delivery}.json", json.dumps(metrics))
                _log.info("%s, kept in %s", metrics, log_folder.path)

    def _count_behind(self, delivery: str, watermark: str) -> int:
        """Count late messages by re-reading the delivery, since Spark only counts late rows after aggregation."""
        messages = self.stream.sparkSession.read.parquet(
            self._released.child(f"delivery={delivery}")
        )
        return (
            usable_messages(messages)
            .filter(col("ts") <= event_time(to_timestamp(lit(watermark))))
            .count()
        )


class FaultInjectingTarget:
    """A `BatchTarget` that fails its stream after a batch is written but before it is committed to the checkpoint."""

    def __init__(self, target: BatchTarget, after_batches: int):
        self.create, self.has = target.create, target.has
        self._target = target
        self._batches_left = after_batches

    @property
    def interrupted(self) -> bool:
        return self._batches_left <= 0

    def append(self, df: DataFrame, batch: str) -> None:
        self._target.append(df, batch)
        self._batches_left -= 1
        if self.interrupted:
            raise RuntimeError(f"planned stop after writing batch {batch}")
