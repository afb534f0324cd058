"""Tests for streaming jobs across micro-batches, restarts and retries. Each `run` restarts from the checkpoint."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from adfunnel.schemas import TOPIC
from adfunnel.sources.exports import stream_export_files
from adfunnel.sources.tables import TABLE_SCHEMAS, stream_parquet
from adfunnel.streaming.landing import MessageRouter, start_export_ingest
from adfunnel.streaming.live_totals import start_hourly_totals
from adfunnel.streaming.runtime import StreamSettings, append_to_folder
from adfunnel.streaming.spend import SpendAlerts
from adfunnel.streaming.visitors import click_conversion_pairs, ended_sessions
from tests.comparison import sorted_rows
from tests.made_up import (
    DAY,
    at,
    deliver,
    envelope,
    event,
    export_line,
    message,
    write_export,
)


class Feed:
    """Test harness that manages a stream's source directory and checkpoint."""

    def __init__(self, spark, root: Path, table: str):
        self._folder, self._table = root / "input", table
        self._folder.mkdir()
        self.stream = stream_parquet(spark, str(self._folder), TABLE_SCHEMAS[table])
        self.settings = StreamSettings(str(root / "checkpoint"), trigger_seconds=None)
        self._output = str(root / "output")
        self._last_job = None

    def run(self, start_job, *rows):
        """Write `rows` to the source, call `start_job(settings)`, and wait for the job to process them."""
        if rows:
            deliver(self._folder, self._table, list(rows))
        job = start_job(self.settings)
        job.wait()
        return job

    def append(self, transform, *rows):
        """Stream `rows` through `transform` and return all output appended so far."""
        self._last_job = self.run(
            partial(append_to_folder, transform(self.stream), self._output), *rows
        )
        return self.stream.sparkSession.read.parquet(self._output)

    def rows_in_state(self):
        return sum(
            state.numRowsTotal
            for state in self._last_job.query.lastProgress.stateOperators
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.settings.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def topic(spark, tmp_path):
    return Feed(spark, tmp_path, "topic_messages")


@pytest.fixture
def tracker(spark, tmp_path):
    return Feed(spark, tmp_path, "tracking")


@pytest.fixture
def counted_state(setting):
    setting("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")


def test_messages_are_routed_exactly_once_on_retry(topic, warehouse):
    router = MessageRouter(
        topic.stream, warehouse.path("events"), warehouse.path("rejects")
    )
    topic.run(router.start, message(0), envelope(b"\xff"))
    topic.forget_last_commit()
    topic.run(router.start, message(1))
    assert router.events.read().count() == 2
    assert sorted_rows(router.rejects.read().select("msg_value", "reason")) == [
        (b"\xff", "unreadable")
    ]


def test_hourly_totals_include_late_messages_and_are_idempotent_on_retry(
    topic, warehouse
):
    totals_table = warehouse.dated_table("totals")
    start_job = partial(start_hourly_totals, topic.stream, totals_table)
    topic.run(start_job, message(0), message(3 * DAY))
    topic.forget_last_commit()
    topic.run(start_job, message(3599, bid=2.0), message(5, "qualified"))
    totals_df = totals_table.read().select("hour_start", "clicks", "qualified", "spend")
    assert sorted_rows(totals_df) == [(at(0), 2, 1, 3.0), (at(3 * DAY), 1, 0, 1.0)]


def test_alert_is_raised_once_across_restarts_retries_and_refunds(
    spark, topic, warehouse
):
    spend_alerts = SpendAlerts(spark, warehouse.path("spend"))
    start_job = partial(spend_alerts.start, topic.stream)
    topic.run(start_job, message(0, bid=9.0), message(1, bid=1.0), message(2, bid=-5.0))
    topic.forget_last_commit()
    topic.run(
        start_job, message(3, bid=6.0), message(4, bid=89.0), message(DAY, bid=9.0)
    )
    alerts_df = spend_alerts.alerts.read().select(
        "threshold", "reached_ts", "spend", "clicks"
    )
    assert sorted_rows(alerts_df) == [(10, at(1), 10.0, 2), (100, at(4), 100.0, 5)]


def test_session_spans_restarts_and_closes_after_33_minutes(tracker):
    assert tracker.append(
        ended_sessions, event(0, uid="a"), event(1979, uid="b")
    ).isEmpty()
    sessions_df = tracker.append(
        ended_sessions, event(1800, "conversion", uid="a"), event(1800 + 1980, uid="c")
    )
    assert sorted_rows(sessions_df) == [("a", at(0), at(1800), 2, 1, 1)]


def test_click_conversion_join_spans_restarts_and_evicts_expired_clicks(
    tracker, counted_state
):
    tracker.append(
        click_conversion_pairs,
        event(99, uid="a"),
        event(100, uid="a"),
        event(100, uid="b"),
    )
    next_day_events = [event(DAY, uid="c"), event(DAY, "conversion", uid="d")]
    pairs_df = tracker.append(
        click_conversion_pairs, event(1900, "conversion", uid="a"), *next_day_events
    )
    assert sorted_rows(pairs_df.select("uid", "seconds_to_apply")) == [("a", 1800)]
    assert tracker.rows_in_state() == 3


def test_late_arriving_older_export_does_not_overwrite_newer_rows(
    spark, warehouse, tmp_path
):
    def ingest_file(file_name, *lines):
        write_export(tmp_path / "exports" / file_name, lines)
        export_stream = stream_export_files(spark, str(tmp_path / "exports"))
        settings = StreamSettings(str(tmp_path / "checkpoint"), trigger_seconds=None)
        job = start_export_ingest(
            export_stream, warehouse.raw_events, warehouse.rejected_lines, settings
        )
        job.wait()
        return sum(progress.numInputRows for progress in job.query.recentProgress)

    row = event(0, bid=3.0)
    ingest_file("2024-04-03.TXT", export_line(row))
    lines_read = ingest_file(
        "2024-04-02.csv",
        export_line(row | {"bid": 2.0}),
        export_line(event(0)),
        "no key",
    )
    assert lines_read == 4
    stored_df = warehouse.raw_events.read().select("bid", "file_name")
    assert sorted_rows(stored_df) == [(1.0, "2024-04-02.csv"), (3.0, "2024-04-03.TXT")]
    assert sorted_rows(warehouse.rejected_lines.read().select("line_text")) == [
        ("no key",)
    ]


def test_micro_batch_cleans_up_temporary_tables(spark, warehouse, tmp_path):
    def list_temporary_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("**/table-*"))

    (tmp_path / "exports").mkdir()
    export_stream = stream_export_files(spark, str(tmp_path / "exports"))
    settings = StreamSettings(str(tmp_path / "checkpoint"), trigger_seconds=0)
    with start_export_ingest(
        export_stream, warehouse.raw_events, warehouse.rejected_lines, settings
    ) as job:
        tables_before = list_temporary_tables()
        write_export(tmp_path / "2024-04-02.csv", [export_line(event(0))])
        (tmp_path / "2024-04-02.csv").rename(tmp_path / "exports" / "2024-04-02.csv")
        job.catch_up()
    assert warehouse.raw_events.read().count() == 1
    assert list_temporary_tables() == tables_before
