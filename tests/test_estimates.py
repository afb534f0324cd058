"""Tests that estimates stay within their documented error bounds, even when the sketches exceed capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from adfunnel.plans.estimates import queries
from tests.comparison import sql_records
from tests.made_up import DAY, event, message, write_tables


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write a high-cardinality dataset with more visitors, bids and placements than any sketch can hold exactly."""
    rng = random.Random(1)

    def generate_click():
        publisher = rng.choice([1, 1, 1, 2, 2, 2, 3])
        ids = {"publisher_id": publisher, "campaign_id": int(rng.expovariate(0.4))}
        return event(
            rng.randrange(10 * DAY),
            uid=str(rng.randrange(50_000 * publisher)),
            bid=rng.expovariate(1),
            **ids,
        )

    messages = [
        message(0, job_id=int(rng.paretovariate(0.1)) % 10**9, publisher_id=n % 2)
        for n in range(60_000)
    ]
    click_events = [generate_click() for _ in range(150_000)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        tracking=click_events,
        topic_messages=messages,
    )


@pytest.fixture(scope="module", params=["awkward_data", "crowded_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clicks(data_dir):
    return sql_records("stored_clicks", data_dir)


def exact_audiences(clicks, key_fn):
    visitors_by_key = defaultdict(set)
    for click in clicks:
        if click["uid"] is not None:
            visitors_by_key[key_fn(click)].add(click["uid"])
    return visitors_by_key


def approx_visitor_count(visitors):
    return pytest.approx(len(visitors), rel=0.03)


def test_campaign_reach(spark, data_dir, clicks):
    exact = exact_audiences(clicks, lambda click: click["campaign_id"])
    rows = queries.approx_campaign_reach(spark, data_dir).collect()
    assert {row.campaign_id: row.clicks for row in rows} == Counter(
        click["campaign_id"] for click in clicks
    )
    assert all(
        row.reach == approx_visitor_count(exact[row.campaign_id]) for row in rows
    )


def test_rolling_visitors(spark, data_dir, clicks):
    exact = exact_audiences(
        clicks, lambda click: (click["publisher_id"], click["ts"].toordinal())
    )
    rows = queries.approx_rolling_visitors(spark, data_dir).collect()
    assert sorted((row.publisher_id, row.dates.toordinal()) for row in rows) == sorted(
        exact
    )
    for row in rows:
        daily_visitors = [
            exact[row.publisher_id, row.dates.toordinal() - days_ago]
            for days_ago in range(7)
        ]
        assert (row.visitors_1_day, row.visitors_7_days) == (
            approx_visitor_count(daily_visitors[0]),
            approx_visitor_count(set().union(*daily_visitors)),
        )


def test_publisher_overlap(spark, data_dir, clicks):
    visitors = exact_audiences(clicks, lambda click: click["publisher_id"])
    exact = {
        (a, b): len(visitors[a] & visitors[b]) / len(visitors[a] | visitors[b])
        for a, b in combinations(sorted(visitors), 2)
    }
    rows = queries.approx_publisher_overlap(spark, data_dir).collect()
    assert len(rows) == len(exact)
    assert {(a, b): jaccard for a, b, jaccard in rows} == pytest.approx(exact, abs=0.01)


def test_bid_quantiles(spark, data_dir, clicks):
    bids_by_publisher = defaultdict(list)
    for click in clicks:
        if click["bid"] == click["cost"]:
            bids_by_publisher[click["publisher_id"]].append(click["bid"])
    rows = queries.approx_bid_quantiles(spark, data_dir).collect()
    assert sorted(row.publisher_id for row in rows) == sorted(bids_by_publisher)
    for row in rows:
        bids = sorted(bids_by_publisher[row.publisher_id])
        assert (row.priced_clicks, row.min_bid, row.max_bid) == (
            len(bids),
            bids[0],
            bids[-1],
        )
        for quantile, bid in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert bid in bids
            assert (
                bisect_left(bids, bid) / len(bids) - 0.001
                <= quantile
                <= bisect_right(bids, bid) / len(bids) + 0.001
            )


def test_heavy_hitter_placements(spark, data_dir):
    events = sql_records("topic_events", data_dir)
    exact = Counter(
        (row["job_id"], row["publisher_id"])
        for row in events
        if row["custom_track"] == "click"
    )
    rows = queries.approx_heavy_placements(spark, data_dir).collect()
    estimated = {(row.job_id, row.publisher_id): row.clicks for row in rows}
    total = exact.total()
    assert {row.total_clicks for row in rows} == {total}
    assert len(estimated) == len(rows)
    assert all(
        placement in estimated
        for placement, count in exact.items()
        if count >= 0.002 * total
    )
    assert all(exact[placement] >= 0.001 * total for placement in estimated)
    assert all(
        abs(count - exact[placement]) <= 0.0005 * total
        for placement, count in estimated.items()
    )
