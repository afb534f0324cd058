"""Tests that loading and publishing are idempotent and safe to retry after a failure at any stage."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from adfunnel.operators.events import decode_messages
from adfunnel.plans.ingest.job_table import (
    CDC_COLUMNS,
    merge_job_changes,
    ownership_periods,
)
from adfunnel.plans.ingest.publishing import (
    ChangePublisher,
    import_and_publish,
    publish_table,
)
from adfunnel.plans.ingest.raw_events import import_exports, import_load_by_load
from tests.comparison import sorted_rows
from tests.made_up import at, event, make_export_lines, export_line, make_df

STORED_EVENT = event(0, bid=1.0, uid="stored")


@pytest.fixture
def lines(spark):
    """Build two loads that both update the stored row. The earlier adds a new row and a synthetic malformed line."""
    later_load = make_export_lines(
        [export_line(STORED_EVENT | {"bid": 3.0, "uid": None})], day=3
    )
    earlier_load = make_export_lines(
        [
            export_line(STORED_EVENT | {"bid": 2.0}),
            export_line(event(9, bid=9.0)),
            "broken",
        ],
        day=2,
    )
    return make_df(spark, "tracking_csv", later_load + earlier_load)


def make_failing_sink():
    error = OSError("planned failure")
    return Mock(**{"upsert.side_effect": error, "publish.side_effect": error})


def published_bids(topic):
    return [bid for (bid,) in sorted_rows(decode_messages(topic.read()).select("bid"))]


@pytest.mark.parametrize("load", [import_exports, import_load_by_load])
def test_import_is_idempotent(spark, warehouse, lines, load):
    warehouse.raw_events.upsert(
        make_df(spark, "tracking", [STORED_EVENT, event(1, bid=7.0, uid="kept")])
    )
    with pytest.raises(OSError):
        load(lines, make_failing_sink(), warehouse.rejected_lines)
    for _ in range(2):
        load(lines, warehouse.raw_events, warehouse.rejected_lines)
        assert sorted_rows(warehouse.raw_events.read().select("bid", "uid")) == [
            (3, None),
            (7, "kept"),
            (9, None),
        ]
        assert sorted_rows(
            warehouse.rejected_lines.read().select("line_no", "line_text")
        ) == [(3, "broken")]


def test_daily_run_publishes_exactly_once_after_successful_import(warehouse, lines):
    for sink_name in ("raw_events", "topic"):
        with pytest.raises(OSError):
            import_and_publish(
                lines, replace(warehouse, **{sink_name: make_failing_sink()}), "monday"
            )
        assert published_bids(warehouse.topic) == []
    for _ in range(2):
        import_and_publish(lines, warehouse, "monday")
        assert published_bids(warehouse.topic) == [3, 9]


def test_rerunning_completed_run_skips_sink_writes(warehouse, lines):
    import_and_publish(lines, warehouse, "monday")
    import_and_publish(
        lines,
        replace(warehouse, raw_events=make_failing_sink(), topic=make_failing_sink()),
        "monday",
    )
    import_and_publish(lines, warehouse, "tuesday")
    assert published_bids(warehouse.topic) == [3, 3, 9, 9]


def test_run_name_must_be_a_valid_directory_name(warehouse, lines):
    with pytest.raises(ValueError, match="run name"):
        import_and_publish(lines, warehouse, "../monday")


def test_rows_without_event_time_are_quarantined_instead_of_published(spark, warehouse):
    df = make_df(spark, "tracking", [STORED_EVENT, event(0, create_time="no key")])
    publish_table(df, warehouse.topic, warehouse.unpublished_rows, "monday")
    assert published_bids(warehouse.topic) == [1]
    assert sorted_rows(warehouse.unpublished_rows.read().select("create_time")) == [
        ("no key",)
    ]


def test_changes_are_published_exactly_once_despite_failed_run(spark, warehouse):
    def publish(topic, *rows):
        ChangePublisher(spark, warehouse.path("feed"), topic).publish(
            make_df(spark, "tracking", list(rows))
        )

    with pytest.raises(OSError):
        publish(make_failing_sink(), STORED_EVENT)
    publish(warehouse.topic, event(5, bid=5.0))
    assert published_bids(warehouse.topic) == [1, 5]
    publish(warehouse.topic, STORED_EVENT | {"uid": "not in the message"})
    assert published_bids(warehouse.topic) == [1, 5]
    for _ in range(2):
        publish(warehouse.topic, STORED_EVENT | {"bid": 2.0})
        assert published_bids(warehouse.topic) == [1, 2, 5]


def make_job_changes(spark, *changes):
    rows = [
        {
            "change_id": change_id,
            "id": job_id,
            "changed_at": at(second),
            "op": op,
            "company_id": company_id,
        }
        for change_id, (job_id, second, op, company_id) in enumerate(changes)
    ]
    return make_df(spark, "job_changes", rows[::-1] + rows)


def test_merge_job_changes_is_idempotent(spark, warehouse):
    jobs = [
        {"id": 1, "company_id": 5},
        {"id": 2},
        {"id": 3, "company_id": 6},
        {"id": 3, "company_id": 4},
        {},
    ]
    warehouse.jobs.create(make_df(spark, "jobs", jobs).select(*CDC_COLUMNS))
    changes_df = make_job_changes(
        spark,
        (1, 9, "update", None),
        (1, 0, "update", 7),
        (2, 0, "delete", None),
        (4, 0, "update", 8),
    )
    for _ in range(2):
        merge_job_changes(warehouse.jobs, changes_df)
        assert sorted_rows(warehouse.jobs.read().select("id", "company_id")) == [
            (1, None),
            (3, 4),
            (4, 8),
        ]


def test_ownership_period_ends_on_delete_but_not_on_same_owner_update(spark):
    changes_df = make_job_changes(
        spark,
        (1, 10, "update", 5),
        (1, 20, "delete", None),
        (1, 30, "insert", 6),
        (1, 30, "update", 5),
    )
    periods_df = ownership_periods(
        make_df(spark, "jobs", [{"id": 1, "company_id": 5}]), changes_df
    )
    assert set(sorted_rows(periods_df)) == {(1, None, at(20), 5), (1, at(30), None, 5)}
