"""Run the streaming jobs to completion on a folder of archived tables. Each uses a new scratch warehouse."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adfunnel.functions.event_time import key_time
from adfunnel.functions.measures import TOTAL_COLUMNS
from adfunnel.operators.events import message_time
from adfunnel.plans.ingest.job_table import CDC_COLUMNS, apply_changes
from adfunnel.schemas import EVENT_VALUES, FUNNEL_TRACKS, REPORT_COUNTS, REPORT_KEYS
from adfunnel.scratch import materialize
from adfunnel.sources.append_table import BatchTarget
from adfunnel.sources.database import embedded_database
from adfunnel.sources.files import Folder
from adfunnel.sources.tables import read_table, read_tables, table_path
from adfunnel.sources.topics import FolderTopic
from adfunnel.sources.warehouse import Warehouse
from adfunnel.streaming.landing import MessageRouter, typed_messages
from adfunnel.streaming.live_totals import start_hourly_totals
from adfunnel.streaming.replay import (
    FaultInjectingTarget,
    Replay,
    quantile_time_buckets,
)
from adfunnel.streaming.runtime import StreamJob, StreamSettings, append_to_folder
from adfunnel.streaming.spend import SpendAlerts, sliding_spend
from adfunnel.streaming.visitors import click_conversion_pairs, ended_sessions


def _archived_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def _replay_topic_by_event_time(spark: SparkSession, data_dir: str) -> Replay:
    messages = read_table(spark, data_dir, "topic_messages")
    return Replay(
        messages,
        quantile_time_buckets(messages, message_time(), sized_by=col("appended_at")),
    )


def _replay_tracking_by_event_time(spark: SparkSession, data_dir: str) -> Replay:
    tracking = read_table(spark, data_dir, "tracking").select(
        "create_time", "uid", *EVENT_VALUES
    )
    return Replay(
        tracking, quantile_time_buckets(tracking, key_time(col("create_time")))
    )


def _available_now_settings(warehouse: Warehouse) -> StreamSettings:
    return StreamSettings(warehouse.path("checkpoints"), trigger_seconds=None)


def _zero_interval_settings(warehouse: Warehouse) -> StreamSettings:
    return StreamSettings(warehouse.path("checkpoints"), trigger_seconds=0)


def _run_append_stream(
    stream_df: DataFrame, replay_fn: Callable[[StreamJob], None] | None = None
) -> DataFrame:
    """Run an append-mode stream on the available input, or on input from `replay_fn`, and return its output."""
    warehouse = Warehouse.scratch(stream_df.sparkSession)
    output_path = warehouse.path("output")
    if replay_fn is None:
        append_to_folder(
            stream_df, output_path, _available_now_settings(warehouse)
        ).wait()
    else:
        replay_fn(
            append_to_folder(stream_df, output_path, _zero_interval_settings(warehouse))
        )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(output_path)


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a typed table with one row per message, including malformed messages."""
    return _run_append_stream(
        typed_messages(_archived_topic(spark, data_dir).read_stream())
    )


def stream_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the topic to an event table and a rejects table, and return the rejects with their reasons."""
    warehouse = Warehouse.scratch(spark)
    messages = _archived_topic(spark, data_dir).read_stream()
    router = MessageRouter(
        messages, warehouse.path("events"), warehouse.path("rejects")
    )
    router.start(_available_now_settings(warehouse)).wait()
    return router.rejects.read().select(
        "msg_partition", "msg_offset", "appended_at", "reason"
    )


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in arrival order and return the resulting hourly totals per job."""
    messages = read_table(spark, data_dir, "topic_messages")
    warehouse = Warehouse.scratch(spark)
    table = warehouse.dated_table("hourly_totals")
    replay = Replay(messages, quantile_time_buckets(messages, col("appended_at")))
    replay.run(
        start_hourly_totals(replay.stream, table, _zero_interval_settings(warehouse))
    )
    return table.read().select("job_id", "hour_start", *TOTAL_COLUMNS)


def stream_sliding_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's clicks and spend over a one-hour window that slides every 15 minutes."""
    return _run_append_stream(
        sliding_spend(_archived_topic(spark, data_dir).read_stream())
    )


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when each campaign's daily spend first reached 10, 100 and 1000."""
    warehouse = Warehouse.scratch(spark)
    spend_monitor = SpendAlerts(spark, warehouse.path("spend"))
    replay = _replay_topic_by_event_time(spark, data_dir)
    replay.run(spend_monitor.start(replay.stream, _zero_interval_settings(warehouse)))
    return spend_monitor.alerts.read()


def stream_click_conversion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed conversions to the visitor's clicks on the same job in the preceding 30 minutes."""
    replay = _replay_tracking_by_event_time(spark, data_dir)
    return _run_append_stream(click_conversion_pairs(replay.stream), replay.run)


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the raw event stream and return the visitor sessions that have closed."""
    replay = _replay_tracking_by_event_time(spark, data_dir)
    return _run_append_stream(ended_sessions(replay.stream), replay.run)
