"""Storage layout of the main jobs' tables under a single root folder."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from adfunnel.schemas import EVENT_VALUES, REPORT, TOPIC, TRACKING
from adfunnel.scratch import new_scratch_path
from adfunnel.session import configure
from adfunnel.sources.append_table import AppendTable
from adfunnel.sources.database import Database, DatabaseJobTable, DatabaseReportTable
from adfunnel.sources.files import Folder
from adfunnel.sources.raw_table import ParquetRawTable, RawTable
from adfunnel.sources.topics import FolderTopic, Topic
from adfunnel.sources.versioned_table import VersionedTable

_log = logging.getLogger(__name__)

_UNPUBLISHED_SCHEMA = StructType(
    [TRACKING[name] for name in ("create_time", *EVENT_VALUES)]
)


@dataclass(frozen=True)
class Warehouse:
    """The pipeline's data stores, from exports to report. Override individual stores with `dataclasses.replace`."""

    spark: SparkSession
    root: str
    raw_events: RawTable
    archive: ParquetRawTable
    rejected_lines: VersionedTable
    unpublished_rows: AppendTable
    topic: Topic
    jobs: VersionedTable | DatabaseJobTable
    report: AppendTable | DatabaseReportTable
    report_checkpoint: str
    untimed_messages: AppendTable
    batch_report: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a warehouse that stores everything as Parquet under `root`."""
        return cls(
            configure(spark),
            root,
            raw_events=ParquetRawTable(spark, f"{root}/raw_events"),
            archive=ParquetRawTable(spark, f"{root}/archive"),
            rejected_lines=VersionedTable(
                spark, f"{root}/quarantine/export_lines", "load_date"
            ),
            unpublished_rows=AppendTable(
                spark, f"{root}/quarantine/raw_events", _UNPUBLISHED_SCHEMA
            ),
            topic=FolderTopic(spark, f"{root}/topic"),
            jobs=VersionedTable(spark, f"{root}/jobs"),
            report=AppendTable(spark, f"{root}/report", REPORT),
            report_checkpoint=f"{root}/checkpoints/report",
            untimed_messages=AppendTable(
                spark, f"{root}/quarantine/untimed_messages", TOPIC
            ),
            batch_report=VersionedTable(spark, f"{root}/batch_report", "dates"),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch directory."""
        return cls.at(spark, new_scratch_path(spark, "warehouse"))

    def with_database(self, database: Database) -> "Warehouse":
        """Return a copy of this warehouse with its job and report tables backed by a SQL database."""
        quarantine = AppendTable(self.spark, self.path("quarantine/report"), REPORT)
        return replace(
            self,
            jobs=DatabaseJobTable(database),
            report=DatabaseReportTable(database, quarantine),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def dated_table(self, name: str) -> VersionedTable:
        """Return the versioned table `name`, partitioned by its `dates` column."""
        return VersionedTable(self.spark, self.path(name), "dates")

    def billing_tables(self) -> list[VersionedTable]:
        """Return the ledger and statements tables."""
        return [
            VersionedTable(self.spark, self.path(name), "week_start")
            for name in ("ledger", "statements")
        ]

    def once(self, run_name: str, step: str, step_fn: Callable[[], object]) -> None:
        """Execute a step of a named run unless it has already completed. A failed step reruns from the beginning."""
        if not re.fullmatch(r"\w[\w.-]*", run_name):
            raise ValueError(
                f"a run name may hold only letters, digits, '_', '.' and '-': {run_name!r}"
            )
        success_markers = Folder(self.spark, self.path(f"runs/{run_name}"))
        if success_markers.has(step):
            _log.info("run %s: %s had finished already", run_name, step)
            return
        step_fn()
        success_markers.add_text(step, "")
        _log.info("run %s: %s finished", run_name, step)
