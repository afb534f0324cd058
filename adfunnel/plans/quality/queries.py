"""Data quality queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adfunnel.plans.quality.clocks import clock_errors
from adfunnel.plans.quality.column_profile import profile_columns
from adfunnel.plans.quality.export_checks import key_conflicts, find_line_errors
from adfunnel.plans.quality.job_coverage import (
    recover_missing_jobs,
    find_duplicate_jobs,
    unbillable_jobs,
)
from adfunnel.plans.quality.topic_audit import (
    lateness_by_day,
    offset_gaps,
    reconcile,
    replays_by_campaign,
)
from adfunnel.sources.tables import read_table, read_tables
from adfunnel.sources.versioned_table import VersionedTable
from adfunnel.sources.warehouse import Warehouse


def tracking_csv_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines with their raw text, and return each error by file and line."""
    quarantine = VersionedTable(
        spark, Warehouse.scratch(spark).path("quarantine/line_faults"), "load_date"
    )
    quarantine.replace(find_line_errors(read_table(spark, data_dir, "tracking_csv")))
    return quarantine.read().select(
        "line_id", "fault", "file_name", "line_no", "rejected"
    )


def tracking_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key conflicts within the exports or with the raw table, and report whether a load would change data."""
    return key_conflicts(*read_tables(spark, data_dir, "tracking_csv", "tracking"))


def tracking_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table column: nulls, placeholder values, distinct values, minimum and maximum."""
    return profile_columns(read_table(spark, data_dir, "tracking"))


def visitor_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of client clock errors per device and browser."""
    return clock_errors(read_table(spark, data_dir, "tracking"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, which a stream silently skips."""
    return offset_gaps(read_table(spark, data_dir, "topic_messages"))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages per partition and day."""
    return lateness_by_day(read_table(spark, data_dir, "topic_messages"))


def replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much replayed messages inflate each campaign's daily metrics without deduplication."""
    return replays_by_campaign(read_table(spark, data_dir, "topic_messages"))


def store_topic_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 3, 25),
    last_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Count unpublished events and surplus messages per job and date in the audited range."""
    return reconcile(
        *read_tables(spark, data_dir, "tracking", "topic_messages"),
        first_date,
        last_date
    )


def job_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the job table, with the clicks and spend that would be double-counted."""
    return find_duplicate_jobs(*read_tables(spark, data_dir, "jobs", "tracking"))


def unmatched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose traffic cannot be billed to any company."""
    return unbillable_jobs(*read_tables(spark, data_dir, "tracking", "jobs"))


def recover_missing_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel events with a null `job_id`, along with the id recovered from their event details."""
    return recover_missing_jobs(*read_tables(spark, data_dir, "tracking", "jobs"))
