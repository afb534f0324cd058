"""Tests for funnel report aggregation rules and incremental refresh."""

import math

import pytest
from adfunnel.plans.reports.funnel_report import (
    full_report,
    hourly_report,
    load_and_refresh,
    rebuild_report,
)
from adfunnel.plans.reports.late_corrections import (
    events_by_arrival,
    merge_late_events,
    write_on_time_funnel,
)
from adfunnel.schemas import AD_IDS
from tests.comparison import assert_same_rows, sorted_rows
from tests.made_up import (
    DAY,
    at,
    event,
    make_export_lines,
    export_line,
    make_df,
    message,
)


def make_report(spark, events, jobs=(), report_fn=full_report):
    return report_fn(
        make_df(spark, "tracking", events), make_df(spark, "jobs", list(jobs))
    )


def test_aggregates_to_one_row_per_ad_per_second(spark):
    ad = {"publisher_id": 2.0, "campaign_id": 3.0, "group_id": 4.0}
    event_types = ["conversion", "conversion", "qualified", "unqualified"]
    events = [event(3600.2, bid=bid, **ad) for bid in (1.0, 4.0, None)] + [
        event(3600.7, t, **ad) for t in event_types
    ]
    assert sorted_rows(make_report(spark, events, [{"id": 1, "company_id": 9}])) == [
        (
            1.0,
            at(3600),
            at(0).date(),
            1,
            2.0,
            9,
            3.0,
            4.0,
            1.67,
            3,
            5.0,
            2,
            1,
            1,
            "Cassandra",
        )
    ]


def test_null_and_nan_ids_are_grouped_with_zero(spark):
    events = [
        event(0, job_id=math.nan, publisher_id=value)
        for value in (None, math.nan, 0.0, -0.0)
    ]
    assert sorted_rows(make_report(spark, events).select(*AD_IDS, "clicks")) == [
        (0, 0, 0, 0, 4)
    ]


def test_excludes_events_without_job_id_timestamp_or_valid_event_type(spark):
    events = [
        event(0, job_id=None),
        event(0, create_time="no key"),
        *(event(0, t) for t in ("Click", "view", None)),
    ]
    assert make_report(spark, events).isEmpty()


def test_duplicate_job_ids_fan_out_rows_except_in_hourly_report(spark):
    events = [event(0), event(0, job_id=1.5)]
    jobs = [{"id": 1, "company_id": company} for company in (8, 7, 7)]
    full_df, hourly_df = (
        make_report(spark, events, jobs, report_fn)
        for report_fn in (full_report, hourly_report)
    )
    assert sorted_rows(full_df.select("job_id", "company_id")) == [
        (1, 7),
        (1, 7),
        (1, 8),
        (1.5, None),
    ]
    assert sorted_rows(hourly_df.select("job_id", "company_id")) == [
        (1, 7),
        (1.5, None),
    ]


def test_refresh_rewrites_only_affected_date_partitions(spark, warehouse):
    unchanged = event(0)
    corrected = event(DAY)
    retracted = event(2 * DAY)
    jobs_df = make_df(spark, "jobs", [])
    report = warehouse.batch_report
    warehouse.raw_events.upsert(
        make_df(spark, "tracking", [unchanged, corrected, retracted])
    )
    rebuild_report(warehouse, jobs_df)
    initial_partition_dirs = report.folders()

    batch = [
        corrected | {"bid": 5.0},
        retracted | {"custom_track": "view"},
        event(3 * DAY),
    ]
    for _ in range(2):
        load_and_refresh(
            make_df(spark, "tracking_csv", make_export_lines(map(export_line, batch))),
            warehouse,
            jobs_df,
        )
        assert sorted_rows(report.read().select("ts", "spend_hour")) == [
            (at(0), 1),
            (at(DAY), 5),
            (at(3 * DAY), 1),
        ]
    assert report.folders()["2024-03-25"] == initial_partition_dirs["2024-03-25"]

    refreshed_df = report.read()
    rebuild_report(warehouse, jobs_df)
    assert_same_rows(report.read(), refreshed_df)


def test_late_event_merge_is_idempotent(spark, warehouse):
    late = {"appended_at": at(1000)}
    messages = [
        message(0),
        message(0, bid=3.0) | late,
        message(1) | late,
        message(2) | {"appended_at": at(182)},
    ]
    events_df = events_by_arrival(make_df(spark, "topic_messages", messages))
    funnel = warehouse.dated_table("funnel")
    write_on_time_funnel(events_df, funnel)
    assert sorted_rows(funnel.read().select("ts", "clicks")) == [(at(0), 1), (at(2), 1)]
    for _ in range(2):
        changes_df = merge_late_events(events_df, funnel)
        assert dict(sorted_rows(changes_df.select("ts", "change_kind"))) == {
            at(0): "update",
            at(1): "insert",
        }
        assert sorted_rows(funnel.read().select("ts", "bid_set")) == [
            (at(0), 2),
            (at(1), 1),
            (at(2), 1),
        ]
