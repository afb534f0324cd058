"""Tests that linear attribution matches a brute-force reference and keeps shuffle volume low."""

import math
import random
from collections import Counter

import pytest

from adfunnel.operators.sequences import Sequences
from adfunnel.plans.visitors.attribution import attribute_linear_credit
from tests.comparison import assert_same_rows
from tests.made_up import DAY, WEEK, event, make_df, table

CREDIT_SCHEMA = "publisher_id double, campaign_id double, credit double, assisted long"


def make_edge_case_events(busy_visitors):
    """Generate events with null and empty visitor IDs, missing publishers, duplicates, and lookback boundary times."""
    rng = random.Random(1)
    visitors = [None, "", *map(str, range(40)), *busy_visitors * 15]
    seconds = [-1, 0, 1, DAY - 1, DAY, WEEK - 1, WEEK, WEEK + 1, 2 * WEEK, 2 * WEEK + 2]
    events = []
    for second in rng.choices(seconds, k=600):
        event_type = rng.choice(["click", "click", "conversion"])
        publisher = rng.choice([None, math.nan, 0.0, 1.0, 2.0])
        events.append(
            event(
                second,
                event_type,
                uid=rng.choice(visitors),
                publisher_id=publisher,
                second=second,
            )
        )
    return events + events[:60]


def brute_force_credit(events, lookback):
    clicks = [
        row
        for row in events
        if row["custom_track"] == "click" and row["uid"] is not None
    ]
    credit, assisted = Counter(), Counter()
    for conversion in (row for row in events if row["custom_track"] == "conversion"):
        touchpoints = [
            (click["publisher_id"] if click["publisher_id"] in (1, 2) else 0.0, 0.0)
            for click in clicks
            if click["uid"] == conversion["uid"]
            and 0 <= conversion["second"] - click["second"] <= lookback
        ] or [(None, None)]
        assisted.update(set(touchpoints))
        for channel in touchpoints:
            credit[channel] += 1 / len(touchpoints)
    return [(*channel, credit[channel], assisted[channel]) for channel in credit]


@pytest.mark.parametrize(
    ("busy_visitors", "lookback"), [([], WEEK), (["busy", None], WEEK), (["busy"], 0)]
)
def test_linear_credit_matches_brute_force_on_edge_cases(
    spark, busy_visitors, lookback
):
    events = make_edge_case_events(busy_visitors)
    expected_df = table(spark, CREDIT_SCHEMA, brute_force_credit(events, lookback))
    assert_same_rows(
        attribute_linear_credit(make_df(spark, "tracking", events), lookback),
        expected_df,
    )


def test_clicks_without_conversions_get_no_credit(spark):
    assert attribute_linear_credit(
        make_df(spark, "tracking", [event(0, uid="a"), event(0)])
    ).isEmpty()


def test_low_volume_visitors_skip_bucketing_shuffles(spark, rows_shuffled):
    visitors = list(map(str, range(100)))
    events = [
        event(day * DAY, uid=uid, publisher_id=float(day))
        for uid in visitors
        for day in range(5)
    ]
    events += [event(WEEK, "conversion", uid=uid) for uid in visitors]
    assert rows_shuffled(
        lambda: attribute_linear_credit(make_df(spark, "tracking", events)).collect()
    ) < 8 * len(events)


def test_click_burst_is_aggregated_before_shuffle(spark, rows_shuffled):
    events = [
        *(event(0, uid="a") for _ in range(2000)),
        event(1, "conversion", uid="a"),
    ]
    assert (
        rows_shuffled(
            lambda: attribute_linear_credit(
                make_df(spark, "tracking", events).coalesce(4)
            ).collect()
        )
        < 100
    )


def test_click_needs_third_running_total_lookup_only_when_attribution_windows_overlap(
    spark, monkeypatch
):
    lookup_counts = []
    original_with_running = Sequences.with_running

    def with_running_spy(sequences, df, agg_fn, **inputs):
        if "sign" in df.columns:
            lookup_counts.append(df.dropna(subset="sign").count())
        return original_with_running(sequences, df, agg_fn, **inputs)

    monkeypatch.setattr(Sequences, "with_running", with_running_spy)
    clicks = [event(second, uid="a") for second in (0, WEEK, 2 * WEEK + 1)]
    attribute_linear_credit(
        make_df(spark, "tracking", [*clicks, event(WEEK, "conversion", uid="a")])
    )
    assert sum(lookup_counts) == 2 + 3 + 2
