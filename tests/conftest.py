"""Shared fixtures for the Spark session and test data directories."""

import json
import os
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from adfunnel import build_session
from adfunnel.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.made_up import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # PySpark converts collected timestamps to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many different plans on few rows, where the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session config value until the end of the test."""
    with ExitStack() as stack:

        def override_conf(key: str, value: str) -> None:
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield override_conf


@pytest.fixture
def rows_shuffled(spark, tmp_path_factory) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action with a dedicated event log and counts the shuffle records written."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def count_shuffle_records(action: Callable[[], object]) -> int:
        log_dir = tmp_path_factory.mktemp("event_log")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "work").read_text().splitlines())
        task_metrics = [
            entry["Task Metrics"] for entry in events if "Task Metrics" in entry
        ]
        assert task_metrics, "the event log holds no tasks"
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    return count_shuffle_records


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
