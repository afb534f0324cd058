"""Archive expired raw events, dropping visitor data but keeping the columns needed to rebuild the report."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from adfunnel.schemas import EVENT_VALUES
from adfunnel.sources.raw_table import ParquetRawTable, RawTable

ARCHIVED_COLUMNS = ("create_time", *EVENT_VALUES)


def archive_expired_events(
    raw_events: ParquetRawTable, archive: ParquetRawTable, cutoff: date
) -> list[str]:
    """Move events before the UTC date `cutoff` to the archive. Other date partitions are neither read nor written.

    Events are upserted into the archive before removal from the raw table, so an interrupted run is safe to retry.
    Expired files are deleted only if this `raw_events` instance wrote them. Files from earlier runs are never deleted:
    their directories are returned, and contain visitor data until the caller removes them.
    """
    expired_dates = raw_events.dates_before(cutoff)
    if expired_dates or not archive.version():
        archive.upsert(raw_events.read(expired_dates).select(*ARCHIVED_COLUMNS))
    return raw_events.remove_before(cutoff)


def reportable_events(
    raw_events: RawTable, archive: ParquetRawTable, dates: Collection[str] | None
) -> DataFrame:
    """Return `ARCHIVED_COLUMNS` for all events or the given `dates`. Reloaded events override archived duplicates."""
    current = raw_events.read(dates).select(*ARCHIVED_COLUMNS)
    if not archive.version():
        return current
    reloaded = raw_events.read(archive.dates_before(date.max))
    return current.union(archive.read(dates).join(reloaded, "create_time", "left_anti"))
