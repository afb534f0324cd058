"""Streaming ingestion of topic messages and export files into landing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from adfunnel.operators.events import decode_messages, reject_reason
from adfunnel.plans.ingest.raw_events import quarantine_lines
from adfunnel.schemas import EVENT_FIELDS, TOPIC
from adfunnel.sources.append_table import AppendTable, empty_frame
from adfunnel.sources.exports import LINE_ORDER, number_lines, parse_latest_rows
from adfunnel.sources.raw_table import ParquetRawTable
from adfunnel.sources.versioned_table import Batch, VersionedTable
from adfunnel.streaming.runtime import (
    Route,
    StreamJob,
    StreamSettings,
    for_each_batch,
    route_each_batch,
)

_TYPED_COLUMNS = ("msg_partition", "msg_offset", *EVENT_FIELDS)


def typed_messages(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset and decoded fields, without filling nulls or filtering rows."""
    return decode_messages(messages).select(*_TYPED_COLUMNS)


class MessageRouter:
    """Routes messages that are valid for the report to `events`, and the rest to `rejects` with a reject reason."""

    def __init__(self, messages: DataFrame, events_path: str, rejects_path: str):
        spark = messages.sparkSession
        self._judged = decode_messages(messages).withColumn("reason", reject_reason())
        self.events = AppendTable(
            spark,
            events_path,
            self._judged.select(*_TYPED_COLUMNS, "create_time").schema,
        )
        self.rejects = AppendTable(
            spark, rejects_path, self._judged.select(*TOPIC.names, "reason").schema
        )

    def start(self, settings: StreamSettings) -> StreamJob:
        is_rejected = col("reason").isNotNull()
        df = self._judged.withColumn("msg_value", when(is_rejected, col("msg_value")))
        return route_each_batch(
            df,
            [Route(~is_rejected, self.events), Route(is_rejected, self.rejects)],
            settings,
        )


def start_export_ingest(
    export_files: DataFrame,
    raw_events: ParquetRawTable,
    quarantine: VersionedTable,
    settings: StreamSettings,
    indexed: bool = False,
) -> StreamJob:
    """Upsert files from `stream_export_files` into the raw table as they arrive.

    Rows are stored with their source load and line, so a late-arriving file cannot overwrite a newer row and batch
    retries are idempotent. `indexed` is passed to `number_lines` and must not change for a given table.
    """

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        lines = number_lines(batch_df, indexed)
        quarantine_lines(lines, quarantine)
        raw_events.keep_latest(parse_latest_rows(lines), LINE_ORDER)

    if not raw_events.version():
        empty_df = number_lines(
            empty_frame(export_files.sparkSession, export_files.schema), indexed
        )
        raw_events.upsert(parse_latest_rows(empty_df).limit(0))
    return for_each_batch(export_files, upsert_batch, settings)
