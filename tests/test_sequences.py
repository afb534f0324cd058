"""Tests that bucketed sequence operators match standard window functions or a brute-force reference."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from adfunnel.operators.sequences import (
    Sequences,
    join_as_of,
    rank_by_size,
    with_follow_up_flag,
)
from tests.comparison import assert_same_rows, sorted_rows
from tests.made_up import at, table

SEQUENCE_SCHEMA = "key string, ts timestamp, serial int, value long"


def random_rows(seed, count=300):
    """Generate rows with a hot key, a null key, tied timestamps, null values, and buckets of zero, one or many rows."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", None]
    seconds = [0, 0, 599, 600, -1, *rng.sample(range(-9000, 9000), 30)]
    return [
        (rng.choice(keys), at(rng.choice(seconds)), n, rng.choice([None, -3, 1, n]))
        for n in range(count)
    ]


@pytest.fixture
def rows(spark):
    return table(
        spark,
        SEQUENCE_SCHEMA,
        [*random_rows(1), ("hot", None, -1, 4), ("alone", at(0), 0, None)],
    )


@pytest.fixture
def sliced(spark):
    return Sequences.in_time(["key"], "ts", "serial")


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy("ts", "serial")


def test_previous_and_next_match_lag_and_lead(rows, sliced, plain):
    values = struct("value")
    assert_same_rows(
        sliced.with_previous(rows, "value"),
        rows.withColumn("previous", lag(values).over(plain)),
    )
    assert_same_rows(
        sliced.with_next(rows, "value"),
        rows.withColumn("next", lead(values).over(plain)),
    )


@pytest.mark.parametrize("combine", [F.sum, F.max, F.min])
def test_running_aggregates_include_ties(rows, combine):
    expected_df = rows.withColumn(
        "so_far", combine("value").over(Window.partitionBy("key").orderBy("ts"))
    )
    assert_same_rows(
        Sequences.in_time(["key"]).with_running(rows, combine, so_far="value"),
        expected_df,
    )


def test_position_matches_row_number(rows, sliced, plain):
    expected_df = rows.withColumn("position", row_number().over(plain).cast("long"))
    assert_same_rows(sliced.with_position(rows, "position"), expected_df)


def test_unbucketed_sequences_match_bucketed_sequences(rows, sliced):
    def apply_operators(sequences):
        lag_lead_df = sequences.with_next(
            sequences.with_previous(rows, "value"), "value"
        )
        return sequences.with_running(lag_lead_df, F.sum, so_far="value")

    assert_same_rows(apply_operators(sliced.uncut()), apply_operators(sliced))


@pytest.mark.parametrize("long_keys", [[], [7.0], [None], [math.nan], [0.0, -0.0]])
def test_split_by_length_isolates_complete_long_sequences(spark, long_keys):
    short_df = table(spark, "key double", [(100.0 + n % 50,) for n in range(200)])
    long_df = table(
        spark,
        "key double",
        [(key,) for key in long_keys for _ in range(20 // len(long_keys))],
    )
    splits = Sequences.in_time(["key"]).split_by_length(short_df.union(long_df))
    assert list(map(sorted_rows, splits)) == [
        sorted_rows(short_df),
        sorted_rows(long_df),
    ]


def test_split_by_length_handles_empty_input(rows, sliced):
    assert all(df.isEmpty() for df in sliced.split_by_length(rows.limit(0)))


def test_rank_by_size_assigns_consecutive_ranks(spark):
    sizes_df = table(
        spark, "key int, size long", [(key, key % 7) for key in range(500)]
    )
    ranked_rows = (
        rank_by_size(sizes_df, "key", "size", "number").orderBy("number").collect()
    )
    assert [row.number for row in ranked_rows] == list(range(1, 501))
    assert [row.size for row in ranked_rows] == sorted(
        (key % 7 for key in range(500)), reverse=True
    )


def test_as_of_join_finds_latest_version(spark):
    probes = random_rows(2)
    history = random_rows(3, 40)
    joined_df = join_as_of(
        table(spark, SEQUENCE_SCHEMA, probes),
        table(spark, SEQUENCE_SCHEMA, history),
        ["key"],
    )
    actual = dict(
        sorted_rows(joined_df.select("serial", col("latest.serial").alias("version")))
    )
    for key, ts, serial, _ in probes:
        matches = [
            (start_ts, version)
            for k, start_ts, version, _ in history
            if key and k == key and start_ts <= ts
        ]
        assert actual[serial] == max(matches, default=(None, None))[1]


@pytest.mark.parametrize("seconds", [1, 600, 3600])
def test_follow_up_window_bounds_are_inclusive(spark, seconds):
    events = random_rows(4)
    follow_ups = random_rows(5, 40)
    flagged_df = with_follow_up_flag(
        table(spark, SEQUENCE_SCHEMA, events),
        table(spark, SEQUENCE_SCHEMA, follow_ups),
        ["key"],
        seconds,
        "followed",
    )
    actual = dict(sorted_rows(flagged_df.select("serial", "followed")))
    for key, ts, serial, _ in events:
        delays = [
            (follow_up_ts - ts).total_seconds()
            for k, follow_up_ts, _, _ in follow_ups
            if key and k == key
        ]
        assert actual[serial] == any(0 <= delay <= seconds for delay in delays)
