"""Batch report jobs over the tables in a data directory. Jobs that write output use a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.plans.reports.funnel_report import (
    clean_events,
    full_report,
    hourly_report,
    load_and_refresh,
)
from adfunnel.plans.reports.late_corrections import (
    events_by_arrival,
    merge_late_events,
    write_on_time_funnel,
)
from adfunnel.plans.reports.topic_metrics import (
    applications_per_group,
    clicks_per_group,
)
from adfunnel.scratch import materialize
from adfunnel.sources.tables import read_table, read_tables
from adfunnel.sources.warehouse import Warehouse


def _write_partitioned_by_date(df: DataFrame, name: str) -> DataFrame:
    table = Warehouse.scratch(df.sparkSession).dated_table(name)
    table.replace(df)
    return table.read()


def report_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full funnel report from the raw event table without writing it."""
    return full_report(*read_tables(spark, data_dir, "tracking", "jobs"))


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full funnel report, partitioned by date, and return it."""
    return _write_partitioned_by_date(report_final(spark, data_dir), "batch_report")


def report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly funnel report, with zero-filled metrics and one company per job, and return it."""
    return _write_partitioned_by_date(
        hourly_report(*read_tables(spark, data_dir, "tracking", "jobs")),
        "hourly_report",
    )


def clean_funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of decoded, zero-filled funnel events, and return it."""
    return _write_partitioned_by_date(
        clean_events(read_table(spark, data_dir, "tracking")), "clean_events"
    )


def report_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, load the exports, overwrite the affected date partitions, and return the full report."""
    tracking, lines, jobs = read_tables(
        spark, data_dir, "tracking", "tracking_csv", "jobs"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.upsert(tracking)
    warehouse.batch_report.replace(full_report(tracking, jobs))
    load_and_refresh(lines, warehouse, jobs)
    return warehouse.batch_report.read()


def report_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel for on-time messages, merge in late arrivals, and return the corrected groups."""
    events = materialize(
        events_by_arrival(read_table(spark, data_dir, "topic_messages"))
    )
    table = Warehouse.scratch(spark).dated_table("funnel")
    write_on_time_funnel(events, table)
    return merge_late_events(events, table)


def click_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, mean bid and spend per report group over the whole topic."""
    return clicks_per_group(read_table(spark, data_dir, "topic_messages"))


def application_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and qualification outcomes per report group over the whole topic."""
    return applications_per_group(read_table(spark, data_dir, "topic_messages"))
