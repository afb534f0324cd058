"""Load export lines into the raw event table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adfunnel.schemas import TRACKING
from adfunnel.sources.exports import rejected_lines, parse_latest_rows
from adfunnel.sources.raw_table import RawTable
from adfunnel.sources.versioned_table import VersionedTable


def quarantine_lines(lines: DataFrame, quarantine: VersionedTable) -> None:
    """Quarantine lines without a valid key. Reloading a file does not create duplicates."""
    quarantine.upsert(rejected_lines(lines), ["load_date", "file_name", "line_no"])


def import_exports(
    lines: DataFrame, raw_events: RawTable, quarantine: VersionedTable
) -> list[str]:
    """Upsert the latest line per key into the raw table, creating it if needed, and return the affected event dates.

    Idempotent for both tables, even when retrying a partially completed import.
    """
    quarantine_lines(lines, quarantine)
    return raw_events.upsert(parse_latest_rows(lines).select(TRACKING.names))


def import_load_by_load(
    lines: DataFrame, raw_events: RawTable, quarantine: VersionedTable
) -> None:
    """Import one `load_date` at a time, oldest first, so that a failure does not affect completed loads."""
    for (load_date,) in sorted(lines.select("load_date").distinct().collect()):
        import_exports(
            lines.filter(col("load_date") == load_date), raw_events, quarantine
        )
