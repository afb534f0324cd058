"""Build the report from the raw event table, in full or incrementally for the dates affected by a load."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, date_trunc, lit

from adfunnel.functions.event_time import date_and_hour
from adfunnel.operators.events import stored_events
from adfunnel.operators.funnel import (
    DEFAULT_SOURCE,
    METRICS,
    conform_report,
    funnel,
    report_rows,
)
from adfunnel.operators.job_lookup import with_company
from adfunnel.plans.ingest.raw_events import import_exports
from adfunnel.plans.ingest.retention import reportable_events
from adfunnel.schemas import EVENT_VALUES
from adfunnel.sources.warehouse import Warehouse


def clean_events(tracking: DataFrame) -> DataFrame:
    """Return funnel events with their event time decoded and missing values filled."""
    events = stored_events(tracking).withColumns(date_and_hour())
    return events.select("create_time", "ts", "dates", "hours", *EVENT_VALUES)


def full_report(
    tracking: DataFrame, jobs: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Build the per-second report, including the latest groups, which a stream would not have finalized yet."""
    return report_rows(funnel(stored_events(tracking)), jobs, source)


def hourly_report(
    tracking: DataFrame, jobs: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Build an hourly report that is safe to sum: null metrics become 0, and each job has only one company."""
    hourly_funnel = funnel(
        stored_events(tracking).withColumn("ts", date_trunc("hour", "ts"))
    )
    zero_filled = hourly_funnel.withColumns(
        {name: coalesce(name, lit(0)) for name in METRICS}
    )
    return conform_report(with_company(zero_filled, jobs), source)


def rebuild_report(
    warehouse: Warehouse, jobs: DataFrame, dates: Collection[str] | None = None
) -> None:
    """Rebuild the batch report from raw and archived events, overwriting all partitions or only those in `dates`."""
    events = reportable_events(warehouse.raw_events, warehouse.archive, dates)
    warehouse.batch_report.replace(full_report(events, jobs), dates)


def load_and_refresh(
    lines: DataFrame, warehouse: Warehouse, jobs: DataFrame
) -> list[str]:
    """Import export lines, rebuild the report for only the affected event dates, and return those dates.

    Event time is derived from the key, so a correction never moves an event to another date.
    """
    affected_dates = import_exports(
        lines, warehouse.raw_events, warehouse.rejected_lines
    )
    rebuild_report(warehouse, jobs, affected_dates)
    return affected_dates
