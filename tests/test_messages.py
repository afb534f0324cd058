"""Tests for message encoding and decoding. The malformed messages are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from adfunnel.operators.events import (
    decode_messages,
    encode_messages,
    reject_reason,
    topic_events,
)
from adfunnel.plans.ingest.queries import publish_events
from adfunnel.schemas import EVENT_FIELDS, EVENT_VALUES, MESSAGE, TOPIC
from adfunnel.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from adfunnel.sql_specs import load_sql
from tests.comparison import assert_same_rows, run_sql, sorted_rows
from tests.made_up import at, envelope, event, make_df, message, table

event_values = st.fixed_dictionaries(
    {
        name: st.none() | (st.text() if name == "custom_track" else st.floats())
        for name in EVENT_VALUES
    }
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(event_values, min_size=10))
def test_encode_decode_round_trip_preserves_values(spark, values):
    tracking_df = make_df(spark, "tracking", [event(0) | value for value in values])
    decoded_df = decode_messages(encode_messages(tracking_df))
    columns = ["create_time", *EVENT_VALUES]
    assert sorted_rows(decoded_df.select(columns)) == sorted_rows(
        tracking_df.select(columns)
    )


def test_published_messages_match_raw_rows(spark, awkward_data):
    published = publish_events(spark, awkward_data).toArrow()
    assert_same_rows(
        published.drop_columns("msg_value"),
        run_sql(load_sql("message_members"), awkward_data),
    )
    assert all(
        json.loads(payload).keys() == set(MESSAGE.names)
        for payload in published["msg_value"].to_pylist()
    )


def test_message_timestamp_comes_from_key_not_client_clock(spark):
    (encoded,) = encode_messages(
        make_df(spark, "tracking", [event(61.9, ts="1999-01-01 00:00:00")])
    ).collect()
    assert json.loads(encoded.msg_value)["ts"] == "2024-03-25 00:01:01"


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    df = make_df(
        spark,
        "topic_messages",
        [message(5, job_id="seven", bid=[1], group_id=math.nan, publisher_id=3)],
    )
    assert sorted_rows(decode_messages(df).select(*EVENT_FIELDS)) == [
        (at(5), None, "click", None, None, "NaN", 3.0)
    ]


def test_accepts_unicode_escapes_in_event_type(spark):
    record = envelope(
        rb'{"ts": "2024-03-25 00:00:00", "job_id": 1, "custom_track": "\u0063lick"}'
    )
    assert topic_events(make_df(spark, "topic_messages", [record])).count() == 1


def test_reject_reason_reports_first_failed_check(spark):
    cases = [
        (envelope(None), "unreadable"),
        (envelope(b"\xff\xfe"), "unreadable"),
        (envelope(b'{"job_id": 1, "custom_track": "cli'), "unreadable"),
        (message(0, "view", job_id=None, ts=None), "no_job"),
        (message(0, "Click", ts=None), "other_track"),
        (message(0, ts="soon"), "no_time"),
        (message(0, job_id=math.nan), None),
    ]
    reasons_df = decode_messages(
        make_df(spark, "topic_messages", [msg for msg, _ in cases])
    ).select(reject_reason())
    assert [reason for (reason,) in reasons_df.collect()] == [
        reason for _, reason in cases
    ]


def test_kafka_records_map_to_and_from_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        table(spark, schema, [(None, b"{}", "events", 2, 40, at(0))])
    )
    assert messages_df.schema == TOPIC
    assert sorted_rows(messages_df) == [(40, 2, at(0), b"{}")]
    row = event(0)
    (record,) = to_kafka_records(
        encode_messages(make_df(spark, "tracking", [row]))
    ).collect()
    assert record.key == json.loads(record.value)["create_time"] == row["create_time"]


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss_unless_overridden(
    spark,
):
    default_options = KafkaTopic(spark, "broker.example:9092", "events").read_options
    assert (default_options["startingOffsets"], default_options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    strict_options = KafkaTopic(
        spark, "broker.example:9092", "events", {"failOnDataLoss": "true"}
    ).read_options
    assert strict_options["failOnDataLoss"] == "true"
