"""Tests for raw event store setup and retention."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from adfunnel.plans.ingest.retention import ARCHIVED_COLUMNS, archive_expired_events
from adfunnel.schemas import TRACKING
from adfunnel.sources.raw_store import CassandraStore, FolderStore, set_up_raw_store
from adfunnel.sources.raw_table import CassandraRawTable
from adfunnel.sources.warehouse import Warehouse
from tests.comparison import sorted_rows
from tests.made_up import DAY, START, event, make_df

CONNECTOR = "org.apache.spark.sql.cassandra"


def test_cassandra_ddl_includes_replication_column_types_and_primary_key(spark):
    statements = []
    table = set_up_raw_store(
        CassandraStore(spark, statements.append),
        "ads",
        "events",
        {"class": "Own", "dc'1": "3"},
    )
    keyspace_ddl, table_ddl = statements
    assert (
        keyspace_ddl
        == """CREATE KEYSPACE IF NOT EXISTS "ads" WITH replication = {'class': 'Own', 'dc''1': '3'}"""
    )
    assert table_ddl.startswith(
        'CREATE TABLE IF NOT EXISTS "ads"."events" (create_time timeuuid, bid double, bn text, '
    )
    assert table_ddl.endswith(
        ", v double, vp text, PRIMARY KEY (create_time))"
    ) and table_ddl.count(",") == len(TRACKING)
    assert table.options == {"keyspace": "ads", "table": "events"}
    with pytest.raises(ValueError, match="not a name"):
        set_up_raw_store(CassandraStore(spark, statements.append), 'ads"')


def test_cassandra_table_passes_connector_options_and_restores_column_order(
    spark, monkeypatch
):
    df = make_df(spark, "tracking", [event(0), event(DAY)])
    mock_spark = Mock()
    mock_save = Mock()
    mock_spark.read.load.return_value = df.select(sorted(TRACKING.names, reverse=True))
    monkeypatch.setattr(type(df.write), "save", mock_save)
    table = CassandraRawTable(mock_spark, "ads", "events", {"ttl": "60"})
    assert sorted_rows(table.read(["2024-03-25"])) == sorted_rows(df.limit(1))
    assert sorted(table.upsert(df)) == ["2024-03-25", "2024-03-26"]
    mock_spark.read.load.assert_called_once_with(
        format=CONNECTOR, keyspace="ads", table="events", ttl="60"
    )
    mock_save.assert_called_once_with(
        format=CONNECTOR, mode="append", keyspace="ads", table="events", ttl="60"
    )


def test_repeated_setup_preserves_replication_and_rows(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    table = set_up_raw_store(store, "ads")
    assert table.read().count() == 0
    table.upsert(make_df(spark, "tracking", [event(0)]))
    assert (
        set_up_raw_store(store, "ads", replication={"class": "Other"}).read().count()
        == 1
    )
    assert store.replication("ads") == {
        "class": "SimpleStrategy",
        "replication_factor": "1",
    }


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    """Return a warehouse whose raw table has one expired date partition, written twice."""
    expired_event = event(-1, uid="old")
    rows = [
        expired_event,
        event(0, uid="new"),
        event(0, uid="timeless", create_time="no key"),
    ]
    for batch in (rows, [expired_event | {"bid": 2.0}]):
        warehouse.raw_events.upsert(make_df(spark, "tracking", batch))
    return warehouse


def raw_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.path("raw_events")).rglob("*.parquet"))


def test_archiving_is_idempotent_after_failure_and_deletes_expired_files(
    loaded, monkeypatch
):
    files = raw_files(loaded)
    with monkeypatch.context() as patch:
        patch.setattr(
            loaded.raw_events,
            "remove_before",
            Mock(side_effect=OSError("planned failure")),
        )
        with pytest.raises(OSError, match="planned failure"):
            archive_expired_events(loaded.raw_events, loaded.archive, START.date())
    assert (loaded.raw_events.read().count(), loaded.archive.read().count()) == (3, 1)

    versions = set()
    for _ in range(2):
        assert (
            archive_expired_events(loaded.raw_events, loaded.archive, START.date())
            == []
        )
        versions.add((loaded.raw_events.version(), loaded.archive.version()))
    assert len(versions) == 1
    assert sorted_rows(loaded.raw_events.read().select("uid")) == [
        ("new",),
        ("timeless",),
    ]
    assert [row.bid for row in loaded.archive.read().collect()] == [2.0]
    assert loaded.archive.read().columns == list(ARCHIVED_COLUMNS)
    assert raw_files(loaded) == {
        file for file in files if file.parent.name != "event_date=2024-03-24"
    }


def test_expired_files_from_previous_run_are_listed_but_not_deleted(spark, loaded):
    files = raw_files(loaded)
    reopened_warehouse = Warehouse.at(spark, loaded.root)
    undeleted_dirs = archive_expired_events(
        reopened_warehouse.raw_events, reopened_warehouse.archive, START.date()
    )
    assert set(undeleted_dirs) == {
        str(file.parent)
        for file in files
        if file.parent.name == "event_date=2024-03-24"
    }
    assert (
        raw_files(loaded) == files and reopened_warehouse.raw_events.read().count() == 2
    )
