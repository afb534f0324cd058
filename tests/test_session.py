"""Tests for Spark session defaults and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from adfunnel import configure
from adfunnel.scratch import materialize_as_table, new_scratch_path, temporary_tables


def test_configure_preserves_user_settings_but_forces_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_overridden_state_store_keeps_compatible_join_state_format(spark):
    session = spark.newSession()
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    session.conf.set("spark.sql.streaming.stateStore.providerClass", hdfs_provider)
    assert (
        configure(session).conf.get("spark.sql.streaming.join.stateFormatVersion")
        == "2"
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "work") for _ in range(2))
    assert first_path != second_path
    assert first_path.removeprefix("file:").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_tables_cleans_up_only_its_own_scope_even_on_error(spark):
    def create_table() -> Path:
        return Path(
            materialize_as_table(spark.range(1)).inputFiles()[0].removeprefix("file:")
        ).parent

    existing_table = create_table()
    with temporary_tables():
        outer_table = create_table()
        with pytest.raises(InterruptedError), temporary_tables():
            inner_table = create_table()
            raise InterruptedError
        assert outer_table.exists() and not inner_table.exists()
    assert (
        existing_table.exists() and create_table().exists() and not outer_table.exists()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "work")
