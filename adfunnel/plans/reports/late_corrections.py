"""Correct stored funnel aggregates with late-arriving messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, to_date, when

from adfunnel.operators.events import topic_events
from adfunnel.operators.funnel import METRICS, funnel
from adfunnel.schemas import EVENT_FIELDS, REPORT_KEYS
from adfunnel.scratch import materialize
from adfunnel.sources.versioned_table import VersionedTable
from adfunnel.streaming.watermark import WAIT


def events_by_arrival(messages: DataFrame, max_delay: timedelta = WAIT) -> DataFrame:
    """Return the topic's funnel events, flagged `late` if appended more than `max_delay` after their event time."""
    return topic_events(messages).select(
        *EVENT_FIELDS, (col("appended_at") > col("ts") + max_delay).alias("late")
    )


def write_on_time_funnel(events: DataFrame, table: VersionedTable) -> None:
    """Overwrite `table` with the funnel aggregates of the on-time events."""
    table.replace(_to_storage_schema(funnel(events.filter(~col("late")))))


def merge_late_events(events: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert every group that has a late event, and return those groups.

    Groups are recomputed from all their events instead of incremented, so the merge is idempotent.
    """
    groups = funnel(events, late_events=count_if("late"), all_late=bool_and("late"))
    change_kind = (
        when(col("all_late"), "insert").otherwise("update").alias("change_kind")
    )
    corrected = groups.filter(col("late_events") > 0).select(
        *REPORT_KEYS, change_kind, "late_events", *METRICS
    )
    corrected = materialize(corrected)
    table.upsert(_to_storage_schema(corrected), REPORT_KEYS)
    return corrected


def _to_storage_schema(groups: DataFrame) -> DataFrame:
    return groups.select(*REPORT_KEYS, *METRICS, to_date("ts").alias("dates"))
