"""Audit the topic for missing, duplicate and out-of-order messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    nanvl,
    shiftright,
    to_date,
    unix_seconds,
    when,
)

from adfunnel.functions.measures import is_track
from adfunnel.operators.events import (
    decode_messages,
    deduplicate_messages,
    fill_missing,
    rows_with_event_time,
    usable_messages,
)
from adfunnel.operators.sequences import Sequences
from adfunnel.schemas import CLICK, EVENT_FIELDS
from adfunnel.scratch import materialize


def _partition_logs() -> Sequences:
    """Define one offset-ordered sequence per topic partition, in buckets of 65,536 offsets."""
    return Sequences(["msg_partition"], ["msg_offset"], shiftright("msg_offset", 16))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the arrival times of the messages before and after it."""
    offsets = messages.select("msg_partition", "msg_offset", "appended_at")
    lagged = _partition_logs().with_previous(offsets, "msg_offset", "appended_at")
    previous_offset = col("previous.msg_offset")
    current_offset = col("msg_offset")
    return lagged.filter(current_offset - previous_offset > 1).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing"),
        col("previous.appended_at").alias("before_at"),
        col("appended_at").alias("after_at"),
    )


def lateness_by_day(messages: DataFrame) -> DataFrame:
    """Summarize lateness, in seconds behind the running maximum event time, per partition and arrival date."""
    event_times = decode_messages(messages).select(
        "msg_partition",
        "msg_offset",
        to_date("appended_at").alias("dates"),
        unix_seconds("ts").alias("second"),
    )
    with_max = _partition_logs().with_running(
        materialize(event_times.dropna(subset="second")), F.max, newest="second"
    )
    lateness = col("newest") - col("second")
    return with_max.groupBy("msg_partition", "dates").agg(
        count("*").alias("messages"),
        count_if(lateness > 0).alias("out_of_order"),
        count_if(lateness >= 180).alias("late_3_minutes"),
        count_if(lateness >= 3600).alias("late_1_hour"),
        F.max(lateness).alias("max_lateness"),
    )


def replays_by_campaign(messages: DataFrame) -> DataFrame:
    """Return reported message counts and spend per campaign and event date, with the portion due to replays."""
    events = fill_missing(deduplicate_messages(usable_messages(messages)))
    message_count = col("sendings")
    replay_count = col("sendings") - col("events")
    cost = when(is_track(CLICK), col("bid")).otherwise(0.0)
    return events.groupBy("campaign_id", to_date("ts").alias("dates")).agg(
        F.sum(message_count).alias("messages"),
        F.sum(replay_count).alias("replays"),
        F.sum(message_count * cost).alias("spend"),
        F.sum(when(replay_count > 0, replay_count * cost).otherwise(0.0)).alias(
            "replayed_spend"
        ),
    )


def reconcile(
    tracking: DataFrame, messages: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Count stored events `missing` from the topic and `surplus` messages, per date and job.

    Events are matched by content, because not every message includes its key.
    """
    stored = rows_with_event_time(tracking).select(
        *EVENT_FIELDS, lit(True).alias("is_stored")
    )
    published = decode_messages(messages).select(
        *EVENT_FIELDS, lit(False).alias("is_stored")
    )
    event_counts = (
        stored.union(published)
        .filter(to_date("ts").between(first_date, last_date))
        .groupBy(*EVENT_FIELDS)
        .agg(
            count_if("is_stored").alias("rows"),
            count_if(~col("is_stored")).alias("messages"),
        )
    )
    count_diff = col("rows") - col("messages")
    return event_counts.groupBy(
        to_date("ts").alias("dates"), nanvl("job_id", lit(0.0)).alias("job_id")
    ).agg(
        F.sum("rows").alias("stored_events"),
        F.sum("messages").alias("published_events"),
        F.sum(greatest(count_diff, lit(0))).alias("missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus"),
    )
