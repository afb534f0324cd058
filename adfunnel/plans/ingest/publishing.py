"""Publish raw events to the topic as JSON messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from adfunnel.functions.event_time import is_time_uuid
from adfunnel.operators.events import encode_messages
from adfunnel.plans.ingest.raw_events import import_exports
from adfunnel.schemas import EVENT_VALUES, TRACKING
from adfunnel.scratch import materialize
from adfunnel.sources.append_table import AppendTable, BatchTarget
from adfunnel.sources.raw_table import ParquetRawTable, event_date
from adfunnel.sources.topics import Topic
from adfunnel.sources.versioned_table import distinct_dates
from adfunnel.sources.warehouse import Warehouse

_PUBLISHED_COLUMNS = ("create_time", *EVENT_VALUES)


def publish_table(
    tracking: DataFrame, topic: Topic, quarantine: BatchTarget, publication: str
) -> None:
    """Publish one message per raw row, routing rows whose key is not a time UUID to `quarantine` instead."""
    quarantine.append(tracking.filter(~is_time_uuid(col("create_time"))), publication)
    topic.publish(encode_messages(tracking), publication)


def publish_raw_events(warehouse: Warehouse, run_name: str) -> None:
    """Publish the warehouse's full raw table, unless it was already published under `run_name`."""
    publish = partial(
        publish_table,
        warehouse.raw_events.read(),
        warehouse.topic,
        warehouse.unpublished_rows,
        run_name,
    )
    warehouse.once(run_name, "publish", publish)


def import_and_publish(lines: DataFrame, warehouse: Warehouse, run_name: str) -> None:
    """Run the daily pipeline: import the exports and, on success, publish the full raw table.

    To resume after a failure at any point, rerun with the same `run_name`, such as the run date.
    """
    warehouse.once(
        run_name,
        "import",
        partial(import_exports, lines, warehouse.raw_events, warehouse.rejected_lines),
    )
    publish_raw_events(warehouse, run_name)


def changed_events(events: DataFrame, published: DataFrame) -> DataFrame:
    """Return the events whose payload is 'new' or 'changed' relative to `published`, labeled in `change_kind`."""
    payload = struct(*EVENT_VALUES)
    joined = events.join(
        published.select("create_time", payload.alias("before")), "create_time", "left"
    )
    kind = when(col("before").isNull(), "new").otherwise("changed")
    return joined.filter(~payload.eqNullSafe(col("before"))).select(
        *_PUBLISHED_COLUMNS, kind.alias("change_kind")
    )


class ChangePublisher:
    """Publishes only new or changed events, storing the last published state per key under `path`.

    Changes are committed to an outbox before sending and marked as published afterwards. If a run fails in
    between, the next run completes the pending delivery regardless of its own input.
    """

    def __init__(self, spark: SparkSession, path: str, topic: Topic):
        schema = StructType([TRACKING[name] for name in _PUBLISHED_COLUMNS]).add(
            "change_kind", "string"
        )
        self.outbox = AppendTable(spark, f"{path}/outbox", schema)
        self._published = ParquetRawTable(spark, f"{path}/published")
        self._topic = topic

    def record(self, events: DataFrame) -> None:
        """Mark raw events as published without sending them."""
        self._published.upsert(events.select(*_PUBLISHED_COLUMNS))

    def publish(self, events: DataFrame) -> None:
        """Publish the `events` that differ from the published state for their dates. Keys must be unique and valid."""
        if not self._published.version():
            self.record(events.limit(0))
        if self.outbox.has(self._next_publication()):
            self._deliver()
        events = materialize(events.select(*_PUBLISHED_COLUMNS))
        published = self._published.read(distinct_dates(events, event_date()))
        self.outbox.append(changed_events(events, published), self._next_publication())
        self._deliver()

    def _next_publication(self) -> str:
        return f"changes-{self._published.version():09d}"

    def _deliver(self) -> None:
        publication = self._next_publication()
        changes = self.outbox.read(publication)
        self._topic.publish(encode_messages(changes), publication)
        self.record(changes)
