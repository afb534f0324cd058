"""Helpers for starting, awaiting and stopping streaming queries."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adfunnel.scratch import temporary_tables
from adfunnel.session import configure
from adfunnel.sources.append_table import BatchTarget
from adfunnel.sources.versioned_table import Batch

_log = logging.getLogger(__name__)

DEFAULT_TRIGGER_SECONDS = 500


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming query.

    With `trigger_seconds=None`, the query processes all available input and then stops (`availableNow`).
    """

    checkpoint: str
    trigger_seconds: int | None = DEFAULT_TRIGGER_SECONDS

    def part(self, name: str) -> "StreamSettings":
        """Return a copy of these settings with the checkpoint in the subfolder `name`."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        configure(rows.sparkSession)
        writer = rows.writeStream.outputMode("append").option(
            "checkpointLocation", self.checkpoint
        )
        if self.trigger_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.trigger_seconds} seconds")


class BatchProgress(NamedTuple):
    """Metrics for one micro-batch: input rows, groups dropped as late, and the starting watermark."""

    batch: Batch
    input_rows: int
    late_groups: int
    watermark: str | None


class StreamJob:
    """A running query. As a context manager, it stops the query on exit."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self._last_reported = -1

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        self.query.processAllAvailable()

    def new_progress(self) -> list[BatchProgress]:
        """Return metrics for the micro-batches completed since the last call."""
        completed_batches = []
        for progress in self.query.recentProgress:
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > self._last_reported
            ):
                self._last_reported = progress.batchId
                batch = Batch(str(progress.id), progress.batchId)
                watermark = progress.eventTime.get("watermark")
                late_groups = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                completed_batches.append(
                    BatchProgress(batch, progress.numInputRows, late_groups, watermark)
                )
        return completed_batches

    def wait(self) -> None:
        """Log progress until the query terminates. If it fails, raise its exception."""
        with self:
            terminated = False
            while not terminated:
                terminated = self.query.awaitTermination(1)
                for progress in self.new_progress():
                    _log.info(
                        "batch %s: %d rows read, %d groups dropped as late, watermark %s",
                        *progress,
                    )

    def stop(self) -> None:
        self.query.stop()


def append_to_folder(rows: DataFrame, path: str, settings: StreamSettings) -> StreamJob:
    """Append a stream to a Parquet folder. Spark's file sink makes each row visible exactly once."""
    return StreamJob(settings.writer(rows).format("parquet").start(path))


def for_each_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    settings: StreamSettings,
) -> StreamJob:
    """Call `handler` on each micro-batch with at-least-once semantics: the last batch is retried after a crash.

    Temporary tables created by `handler` are deleted at the end of each batch.
    """
    stream_id = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _adaptive_execution(batch_df.sparkSession), temporary_tables():
            handler(batch_df, Batch(stream_id.result(), batch_id))

    query = settings.writer(rows).foreachBatch(process_batch).start()
    stream_id.set_result(str(query.id))
    return StreamJob(query)


class Route(NamedTuple):
    """A routing rule: micro-batch rows matching `condition` are transformed by `finish` and appended to `target`."""

    condition: Column
    target: BatchTarget
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows


def route_each_batch(
    rows: DataFrame, routes: Sequence[Route], settings: StreamSettings
) -> StreamJob:
    """Compute each micro-batch once, and append its rows to their targets exactly once."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        pending_routes = [route for route in routes if not route.target.has(str(batch))]
        batch_df.persist()
        try:
            for route in pending_routes:
                route.target.append(
                    route.finish(batch_df.filter(route.condition)), str(batch)
                )
            if not pending_routes:
                # A retried batch must still be evaluated, or its state store updates would not be committed.
                batch_df.count()
        finally:
            batch_df.unpersist()

    for route in routes:
        route.target.create()
    return for_each_batch(rows, append_batch, settings)


@contextmanager
def _adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Spark disables it for stateful streams, but batch steps need it to handle skewed keys."""
    key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
