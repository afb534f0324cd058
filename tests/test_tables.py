"""Tests that table writes are atomic and idempotent."""

import math
from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from adfunnel.plans.reports.funnel_report import full_report
from adfunnel.sources.database import DatabaseJobTable, embedded_database
from adfunnel.sources.versioned_table import Batch, VersionedTable
from tests.comparison import sorted_rows
from tests.made_up import event, with_failing_task, make_df, table

MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)
JOB_FAILURE = (PySparkException, Py4JJavaError)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture(params=["folder", "database"])
def report_table(request, warehouse):
    if request.param == "folder":
        return warehouse.report
    return warehouse.with_database(request.getfixturevalue("database")).report


@pytest.fixture(params=["folder", "database"])
def job_table(request, warehouse):
    return (
        warehouse.jobs
        if request.param == "folder"
        else DatabaseJobTable(request.getfixturevalue("database"))
    )


@pytest.fixture
def twin_rows(spark):
    """Return two identical report rows produced by a duplicate job ID."""
    return full_report(
        make_df(spark, "tracking", [event(0), event(0)]),
        make_df(spark, "jobs", [{"id": 1}] * 2),
    )


@pytest.fixture
def dated(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"), "dates")
    versioned_table.create(
        make_keyed_df(spark, (1, "old", MONDAY), (2, "old", TUESDAY), (3, "old", None))
    )
    return versioned_table


def make_keyed_df(spark, *rows):
    return table(spark, "key int, text string, dates date", rows)


def collect_texts(df):
    return sorted_rows(df.select("key", "text"))


def test_upsert_rewrites_only_affected_partitions(spark, dated):
    folders_before = dated.folders()
    dated.upsert(
        make_keyed_df(spark, (2, None, TUESDAY), (4, "new", TUESDAY), (3, "new", None)),
        ["key"],
    )
    assert collect_texts(dated.read()) == [
        (1, "old"),
        (2, None),
        (3, "new"),
        (4, "new"),
    ]
    assert dated.folders()[str(MONDAY)] == folders_before.pop(str(MONDAY))
    assert set(folders_before.values()) <= set(dated.unused_folders())
    assert set(dated.folders().values()).isdisjoint(dated.unused_folders())


def test_upsert_allows_new_and_missing_columns(spark, dated):
    assert dated.upsert(
        table(spark, "key int, dates date, more int", [(4, MONDAY, 9)]), ["key"]
    ) == [str(MONDAY)]
    actual = sorted_rows(dated.read().select("key", "text", "more"))
    assert actual == [
        (1, "old", None),
        (2, "old", None),
        (3, "old", None),
        (4, None, 9),
    ]


def test_upsert_shuffles_each_row_once(spark, dated, rows_shuffled):
    updates_df = make_keyed_df(
        spark, *[(key, "new", MONDAY) for key in range(100, 200)]
    )
    assert (
        rows_shuffled(lambda: dated.upsert(updates_df, ["key"]))
        == dated.read([str(MONDAY)]).count()
        == 101
    )


@pytest.mark.parametrize("date_column", ["dates", None])
def test_upsert_preserves_null_and_duplicate_keys_and_accepts_empty_input(
    spark, tmp_path, date_column
):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"), date_column)
    unchanged_rows = [
        (None, "old", MONDAY),
        (2, None, MONDAY),
        (2, None, MONDAY),
        (3, "", None),
    ]
    new_rows = [
        (None, "new", MONDAY),
        (1, "new", MONDAY),
        (1, None, MONDAY),
        (4, "new", None),
        (5, "new", TUESDAY),
    ]
    versioned_table.create(
        make_keyed_df(
            spark,
            *unchanged_rows,
            (1, "old", MONDAY),
            (1, "old", MONDAY),
            (5, "old", TUESDAY)
        )
    )
    for batch_rows in (new_rows, []):
        versioned_table.upsert(make_keyed_df(spark, *batch_rows), ["key"])
        assert sorted_rows(versioned_table.read()) == sorted_rows(
            make_keyed_df(spark, *unchanged_rows, *new_rows)
        )


def test_upserts_do_not_accumulate_small_files(spark, dated):
    for key in range(10, 14):
        dated.upsert(make_keyed_df(spark, (key, "new", MONDAY)), ["key"])
    assert len(dated.read([str(MONDAY)]).inputFiles()) <= 2


def test_merge_fails_on_concurrent_commit(spark, dated):
    def merge_with_concurrent_write(existing_df, updates_df):
        VersionedTable(spark, dated.path, "dates").replace(
            make_keyed_df(spark, (5, "faster", MONDAY))
        )
        return existing_df.union(updates_df)

    with pytest.raises(FileExistsError):
        dated.merge(
            make_keyed_df(spark, (6, "slower", MONDAY)), merge_with_concurrent_write
        )
    assert collect_texts(dated.read()) == [(5, "faster")]


def test_reads_have_snapshot_isolation(spark, dated):
    snapshot_df = dated.read()
    dated.replace(make_keyed_df(spark))
    assert (snapshot_df.count(), dated.read().count()) == (3, 0)


@pytest.mark.parametrize("date_column", ["dates", None])
def test_replaced_files_are_deleted_after_grace_period(spark, tmp_path, date_column):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "table"), date_column, grace=timedelta(0)
    )
    versioned_table.create(
        make_keyed_df(spark, (1, "old", MONDAY), (2, "old", TUESDAY))
    )
    for text in ("newer", "newest"):
        versioned_table.upsert(make_keyed_df(spark, (2, text, TUESDAY)), ["key"])
    assert collect_texts(versioned_table.read()) == [(1, "old"), (2, "newest")]
    assert versioned_table.unused_folders() == []


def test_files_from_other_writers_are_not_deleted(spark, dated):
    other_writer_folders = sorted(dated.folders().values())
    VersionedTable(spark, dated.path, "dates", grace=timedelta(0)).replace(
        make_keyed_df(spark, (1, "new", MONDAY))
    )
    assert dated.unused_folders() == other_writer_folders


def test_failed_write_preserves_last_committed_version(spark, dated):
    with pytest.raises(JOB_FAILURE, match="planned failure"):
        dated.replace(with_failing_task(make_keyed_df(spark, (1, "new", MONDAY))))
    with pytest.raises(JOB_FAILURE, match="planned failure"):
        dated.merge(
            make_keyed_df(spark, (4, "new", MONDAY)),
            lambda existing_df, _: with_failing_task(existing_df),
            keep_added=True,
        )
    with pytest.raises(ValueError, match="outside the dates"):
        dated.replace(make_keyed_df(spark, (1, "new", MONDAY)), [str(TUESDAY)])
    assert collect_texts(VersionedTable(spark, dated.path, "dates").read()) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
    ]


def test_committed_batches_are_tracked_per_stream(spark, dated):
    for batch_id in range(5):
        dated.replace(make_keyed_df(spark), [], Batch("first", batch_id))
    reopened = VersionedTable(spark, dated.path, "dates")
    assert reopened.version() == 6
    assert reopened.has(Batch("first", 4))
    assert not reopened.has(Batch("first", 5))
    assert not reopened.has(Batch("second", 0))


def test_batch_append_is_atomic_and_idempotent(report_table, twin_rows):
    report_table.create()
    with pytest.raises(JOB_FAILURE, match="planned failure"):
        report_table.append(with_failing_task(twin_rows), "one")
    assert (report_table.has("one"), report_table.read().count()) == (False, 0)
    for batch_id in ("one", "one", "two"):
        report_table.create()
        report_table.append(twin_rows, batch_id)
    assert (report_table.has("one"), report_table.read().count()) == (True, 4)


def test_job_table_import_is_atomic_and_runs_only_once(spark, job_table):
    jobs_df = make_df(
        spark,
        "jobs",
        [
            {"id": 1, "description": 'long "text"\n' * 5000},
            {"id": 1},
            {"company_id": 7},
        ],
    )
    with pytest.raises(JOB_FAILURE, match="planned failure"):
        job_table.create(with_failing_task(jobs_df))
    assert job_table.create(jobs_df)
    assert not job_table.create(make_df(spark, "jobs", [{"id": 2}]))
    assert sorted_rows(job_table.read()) == sorted_rows(jobs_df)


def test_database_stores_counts_as_strings_and_rejects_null_job_id(
    database, warehouse, twin_rows
):
    report = warehouse.with_database(database).report
    report.create()
    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        report.append(twin_rows.withColumn("job_id", lit(None).cast("double")), "one")
    report.append(twin_rows, "one")
    assert (
        sorted_rows(report.read().select("clicks", "conversion")) == [("2", None)] * 2
    )


def test_non_finite_values_are_nulled_in_database_and_quarantined(
    spark, database, warehouse
):
    clicks = [
        event(0, bid=1e308),
        event(0, bid=1e308),
        event(1, bid=math.inf),
        event(1, bid=-math.inf),
        event(2),
    ]
    report_df = full_report(
        make_df(spark, "tracking", [*clicks, event(3, job_id=math.inf)]),
        make_df(spark, "jobs", []),
    )
    report = warehouse.with_database(database).report
    report.create()
    report.append(report_df, "one")
    assert [row.spend_hour for row in report.read().orderBy("ts").collect()] == [
        None,
        None,
        1.0,
    ]
    quarantined_df = report.quarantine.read().select("job_id", "spend_hour")
    assert sorted_rows(quarantined_df) == [
        (1.0, "NaN"),
        (1.0, math.inf),
        (math.inf, 1.0),
    ]
