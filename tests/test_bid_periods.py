"""Tests for constant-bid periods, checked against a sequential scan with and without skewed placements."""

import math
import random
from itertools import groupby

import pytest

from adfunnel.operators.sequences import Sequences
from adfunnel.plans.performance.campaigns import constant_bid_periods
from tests.comparison import assert_same_rows
from tests.made_up import DAY, at, event, make_df, table

BID_PERIOD_SCHEMA = (
    "job_id double, publisher_id double, period_no long, bid double, previous_bid double, "
    "first_ts timestamp, last_ts timestamp, clicks long"
)


def make_edge_case_clicks(skewed_jobs):
    """Generate clicks with missing ids and bids, signed zeros, tied timestamps and duplicate rows."""
    rng = random.Random(1)
    job_ids = [None, math.nan, *map(float, range(30)), *skewed_jobs * 20]
    clicks = []
    for second in rng.choices([-1, 0, 4, 5, 6, 600, DAY], k=600):
        ids = {
            "job_id": rng.choice(job_ids),
            "publisher_id": rng.choice([None, math.nan, -0.0, 1.0]),
        }
        clicks.append(
            event(
                second,
                bid=rng.choice([None, math.nan, 0.0, -0.0, 1.0, 1.0, 2.0]),
                second=second,
                **ids,
            )
        )
    return clicks + clicks[:60]


def brute_force_periods(clicks):
    def get_placement_key(click):
        return tuple(
            0.0 if math.isnan(value := click[name] or 0.0) else value
            for name in ("job_id", "publisher_id")
        )

    valid_clicks = [
        click
        for click in clicks
        if click["job_id"] is not None and click["bid"] in (0, 1, 2)
    ]
    valid_clicks.sort(
        key=lambda click: (
            get_placement_key(click),
            click["second"],
            click["create_time"],
        )
    )
    for placement_key, placement_clicks in groupby(valid_clicks, get_placement_key):
        previous_bid = None
        for period_no, (bid, period_clicks) in enumerate(
            groupby(placement_clicks, lambda click: click["bid"]), 1
        ):
            timestamps = [at(click["second"]) for click in period_clicks]
            yield (
                *placement_key,
                period_no,
                bid,
                previous_bid,
                timestamps[0],
                timestamps[-1],
                len(timestamps),
            )
            previous_bid = bid


@pytest.mark.parametrize("busy_jobs", [[], [math.nan, 7.0]])
def test_periods_match_brute_force_on_edge_case_clicks(spark, busy_jobs):
    clicks = make_edge_case_clicks(busy_jobs)
    # The malformed keys are synthetic.
    invalid_key_clicks = [event(0, create_time=key) for key in (None, "", "no key")]
    periods_df = constant_bid_periods(
        make_df(spark, "tracking", clicks + invalid_key_clicks)
    )
    assert_same_rows(
        periods_df, table(spark, BID_PERIOD_SCHEMA, brute_force_periods(clicks))
    )


def test_clicks_of_non_skewed_placements_are_shuffled_once(spark, rows_shuffled):
    clicks = [
        event(60 * minute, job_id=float(job))
        for job in range(40)
        for minute in range(50)
    ]
    assert rows_shuffled(
        lambda: constant_bid_periods(make_df(spark, "tracking", clicks)).collect()
    ) < 1.5 * len(clicks)


def test_only_skewed_placements_are_sliced(spark, monkeypatch):
    sliced_job_ids = []
    original_with_previous = Sequences.with_previous

    def spy_with_previous(sequences, df, *columns):
        if sequences.slice_by is not None:
            sliced_job_ids.extend(row.job_id for row in df.collect())
        return original_with_previous(sequences, df, *columns)

    monkeypatch.setattr(Sequences, "with_previous", spy_with_previous)
    clicks = [event(second, job_id=float(max(second, 19))) for second in range(100)]
    constant_bid_periods(make_df(spark, "tracking", clicks))
    assert sliced_job_ids == [19.0] * 20
