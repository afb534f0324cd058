"""Parse and filter raw rows and messages into funnel events. All functions also support streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    greatest,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from adfunnel.functions.event_time import (
    format_time,
    is_time_uuid,
    parse_time,
    time_uuid_to_timestamp,
)
from adfunnel.functions.measures import is_number, is_track, zero_if_missing
from adfunnel.functions.structs import expand_struct_once
from adfunnel.schemas import (
    AD_IDS,
    CLICK,
    EVENT_FIELDS,
    EVENT_VALUES,
    FUNNEL_TRACKS,
    MESSAGE,
)


def rows_with_event_time(tracking: DataFrame) -> DataFrame:
    """Keep rows with a valid time UUID and replace the client-side `ts` with the UUID's timestamp."""
    key = col("create_time")
    return tracking.filter(is_time_uuid(key)).withColumn(
        "ts", time_uuid_to_timestamp(key)
    )


def encode_messages(tracking: DataFrame) -> DataFrame:
    """Serialize each raw row with an event time as a JSON message (`msg_key`, `msg_value`), including null fields."""
    payload = to_json(struct(*MESSAGE.names), {"ignoreNullFields": "false"})
    events = rows_with_event_time(tracking).withColumn("ts", format_time(col("ts")))
    return events.select(
        col("create_time").alias("msg_key"), payload.cast("binary").alias("msg_value")
    )


def _parsed_value() -> Column:
    return from_json(try_validate_utf8(col("msg_value").cast("string")), MESSAGE)


def message_time() -> Column:
    """Extract the event time from `msg_value`, or null. Wrapping it in an array makes Spark parse only once."""
    return transform(array(_parsed_value()["ts"]), parse_time)[0]


def message_members(messages: DataFrame) -> DataFrame:
    """Add the unmodified fields of `msg_value` as columns. Payloads that are not UTF-8 JSON objects yield nulls."""
    return messages.select("*", expand_struct_once(_parsed_value()))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the fields of `msg_value` as columns, parsing `ts` as a timestamp. Never fails on malformed messages."""
    return message_members(messages).withColumn("ts", parse_time(col("ts")))


def reject_reason() -> Column:
    """Return the reason a decoded message is excluded from the report, or null if it is valid."""
    is_readable = greatest(*[col(name).isNotNull() for name in EVENT_FIELDS])
    track = col("custom_track")
    return (
        when(~is_readable, "unreadable")
        .when(col("job_id").isNull(), "no_job")
        .when(track.isNull() | ~track.isin(*FUNNEL_TRACKS), "other_track")
        .when(col("ts").isNull(), "no_time")
    )


def on_job_tracks(tracks: Sequence[str] = FUNNEL_TRACKS) -> Column:
    """Return whether an event has a non-null `job_id` (including NaN) and a track in `tracks`."""
    return col("job_id").isNotNull() & col("custom_track").isin(*tracks)


def fill_missing(events: DataFrame) -> DataFrame:
    """Replace null or NaN ids and click bids with 0, making them indistinguishable from real zeros."""
    bid = when(is_track(CLICK), zero_if_missing("bid")).otherwise(col("bid"))
    return events.withColumns(
        {name: zero_if_missing(name) for name in AD_IDS} | {"bid": bid}
    )


def stored_events(
    tracking: DataFrame, tracks: Sequence[str] = FUNNEL_TRACKS
) -> DataFrame:
    """Return raw rows that have an event time, a job id and a track in `tracks`, with missing values filled."""
    return fill_missing(rows_with_event_time(tracking.filter(on_job_tracks(tracks))))


def stored_clicks(tracking: DataFrame) -> DataFrame:
    """Return the click events from `stored_events`."""
    return stored_events(tracking, [CLICK])


def priced_clicks(tracking: DataFrame) -> DataFrame:
    """Return clicks that have a bid, for analyses where an imputed 0 would be mistaken for a price."""
    return stored_clicks(tracking.filter(is_number("bid")))


def _track_prefilter(tracks: Sequence[str]) -> Column:
    """Build a substring prefilter for `tracks` on `msg_value`, which is much cheaper than parsing it.

    There are no false negatives, since JSON can encode a track name only literally or with Unicode escapes.
    """
    payload = col("msg_value").cast("string")
    return reduce(or_, [payload.contains(substring) for substring in (*tracks, "\\u")])


def job_messages(
    messages: DataFrame, tracks: Sequence[str] = FUNNEL_TRACKS
) -> DataFrame:
    """Return decoded messages that have a job id and a track in `tracks`, without filling missing values."""
    return decode_messages(messages.filter(_track_prefilter(tracks))).filter(
        on_job_tracks(tracks)
    )


def usable_messages(
    messages: DataFrame, tracks: Sequence[str] = FUNNEL_TRACKS
) -> DataFrame:
    """Return the `job_messages` that have an event time."""
    return job_messages(messages, tracks).filter(col("ts").isNotNull())


def deduplicate_messages(decoded: DataFrame, time_col: str = "ts") -> DataFrame:
    """Deduplicate decoded messages, adding the delivery count (`sendings`) and event count (`events`).

    Duplicates with a key count as one event. Those without cannot be distinguished from new events, so each is
    counted. Unlike streaming `dropDuplicates`, counting pre-aggregates bursts of duplicates before the shuffle.
    """
    deduplicated = decoded.groupBy(time_col, "create_time", *EVENT_VALUES).agg(
        count("*").alias("sendings")
    )
    return deduplicated.withColumn(
        "events", when(col("create_time").isNull(), col("sendings")).otherwise(1)
    )


def topic_events(
    messages: DataFrame, tracks: Sequence[str] = FUNNEL_TRACKS
) -> DataFrame:
    """Return `usable_messages` with missing values filled."""
    return fill_missing(usable_messages(messages, tracks))
