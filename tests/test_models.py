"""Tests that models beat simple baselines on held-out events, detect synthetic patterns, and avoid data leakage."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, mode

from adfunnel.models import classifier, forecast, queries, recommendations
from adfunnel.sources.tables import read_table
from adfunnel.sql_specs import load_sql
from tests.comparison import run_sql, sql_records
from tests.made_up import DAY, START, WEEK, at, event, make_df, table, write_tables


@pytest.fixture(scope="module")
def planted_data(tmp_path_factory):
    """Synthetic traffic with one click bot. Desktop converts more often; desktop and publisher 1 qualify more often."""
    rng = random.Random(1)
    rows = [
        event(-DAY + 2 * n, uid="bot", publisher_id=9.0, campaign_id=2.0)
        for n in range(60)
    ]
    for visitor in range(3000):
        second = rng.randrange(-2 * WEEK, WEEK)
        is_desktop = rng.random() < 0.5
        publisher = rng.choice([1.0, 2.0])
        visit = {
            "uid": f"v{visitor}",
            "md": str(not is_desktop),
            "publisher_id": publisher,
            "campaign_id": 1.0,
        }
        rows.append(
            event(second, bid=rng.choice([1.0] * 20 + [None, math.nan, 0.0]), **visit)
        )
        if rng.random() < (0.7 if is_desktop else 0.2):
            is_qualified = rng.random() < 0.1 + 0.4 * is_desktop + 0.4 * (
                publisher == 1
            )
            rows.append(event(second + 60, "conversion", **visit))
            rows.append(
                event(
                    second + 120,
                    "qualified" if is_qualified else "unqualified",
                    **visit,
                )
            )
    return write_tables(tmp_path_factory.mktemp("planted"), tracking=rows)


@pytest.fixture(params=["planted_data", "large_data"])
def learnable_data(request):
    return request.getfixturevalue(request.param)


def load_events(data_dir):
    return (
        run_sql(load_sql("stored_events"), data_dir)
        .to_pandas()
        .set_index("create_time")
    )


def labelled_clicks(data_dir):
    events = load_events(data_dir).dropna(subset="uid")
    conversion_times = (
        events[events.custom_track == "conversion"]
        .groupby(["uid", "job_id"])
        .second.agg(list)
        .to_dict()
    )
    clicks = events[events.custom_track == "click"]
    return clicks.assign(
        outcome=[
            any(
                0 <= conversion_time - click_time <= 3600
                for conversion_time in conversion_times.get((uid, job), [])
            )
            for uid, job, click_time in zip(clicks.uid, clicks.job_id, clicks.second)
        ]
    )


def labelled_verdicts(data_dir):
    verdicts = load_events(data_dir).query(
        "custom_track in ['qualified', 'unqualified']"
    )
    return verdicts.assign(outcome=verdicts.custom_track == "qualified")


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def validate_scores(scored, examples):
    """Check that each held-out example is scored once and labelled correctly; return them with their probabilities."""
    scored = scored.toArrow().to_pandas().set_index("create_time")
    test_set = examples[examples.ts >= START]
    assert scored.index.is_unique
    assert scored.iloc[:, 0].to_dict() == test_set.outcome.to_dict()
    assert scored.probability.between(0, 1).all()
    return test_set.join(scored.probability)


classifiers = pytest.mark.parametrize(
    ("model", "label"),
    [
        (queries.conversion_model, labelled_clicks),
        (queries.qualification_model, labelled_verdicts),
    ],
)


@classifiers
def test_classifier_is_calibrated_and_beats_publisher_rate_baseline(
    spark, learnable_data, model, label
):
    examples = label(learnable_data)
    test = validate_scores(model(spark, learnable_data), examples)
    train = examples[examples.ts < START]
    baseline = test.publisher_id.map(
        train.groupby("publisher_id").outcome.mean()
    ).fillna(train.outcome.mean())
    assert test.probability.mean() == pytest.approx(test.outcome.mean(), abs=0.05)
    assert area_under_curve(test.probability, test.outcome) > area_under_curve(
        baseline, test.outcome
    )


@classifiers
def test_classifier_scores_all_edge_case_rows(spark, awkward_data, model, label):
    validate_scores(model(spark, awkward_data), label(awkward_data))


def test_conversions_after_cutoff_do_not_leak_into_training(spark, tmp_path):
    clicks = [event(second, uid=f"v{second}") for second in (-DAY, -10, DAY)]
    probabilities = [
        queries.conversion_model(
            spark, write_tables(tmp_path / name, tracking=clicks + future)
        )
        .first()
        .probability
        for name, future in (
            ("without", []),
            ("with", [event(10, "conversion", uid="v-10")]),
        )
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


def test_rare_value_in_high_cardinality_feature_remains_predictive(spark, tmp_path):
    noise_df = spark.range(60_000).selectExpr(
        "string(id div 2) AS host", "id % 2 = 0 AS applied"
    )
    df = noise_df.union(spark.range(100).selectExpr("'planted'", "true"))
    examples = df.select(
        "host", "applied", classifier.hash_features({"host": col("host")})
    )
    classifier.train(examples, "applied", str(tmp_path / "model"))
    scored = classifier.score(
        examples.where("host IN ('7', 'planted')"), str(tmp_path / "model")
    )
    assert dict(scored.select("host", "probability").collect()) == pytest.approx(
        {"7": 0.5, "planted": 0.9}, abs=0.05
    )


def validate_recommendations(spark, data_dir):
    """Validate the rankings; return each visitor's recommended jobs and jobs clicked before and after the cutoff."""
    train_jobs = defaultdict(set)
    test_jobs = defaultdict(set)
    recommended = defaultdict(list)
    for click in sql_records("stored_clicks", data_dir):
        if click["uid"] is not None:
            (train_jobs if click["ts"] < START else test_jobs)[click["uid"]].add(
                click["job_id"]
            )
    for row in queries.job_recommendations(spark, data_dir).orderBy("place").collect():
        recommended[row.uid].append(row)
    known_jobs = set().union(*train_jobs.values())
    assert recommended.keys() <= train_jobs.keys()
    for uid, seen in train_jobs.items():
        rows = recommended[uid]
        assert [row.place for row in rows] == list(
            range(1, min(5, len(known_jobs) - len(seen)) + 1)
        )
        assert len(
            {row.job_id for row in rows if row.job_id in known_jobs} - seen
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            filter(math.isfinite, (row.score for row in rows)), reverse=True
        )
    return (
        {uid: {row.job_id for row in rows} for uid, rows in recommended.items()},
        train_jobs,
        test_jobs,
    )


def test_recommends_unseen_jobs_for_all_edge_case_visitors(spark, awkward_data):
    validate_recommendations(spark, awkward_data)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    paths = [
        list(
            dict.fromkeys(
                int(60 * rng.random() ** 2) for _ in range(rng.choice([1, 3, 40]))
            )
        )
        for _ in range(90)
    ]
    clicks = [
        (str(uid), float(job), at(900 * step))
        for uid, path in enumerate(paths)
        for step, job in enumerate(path)
    ]
    transitions = np.zeros((60, 60))
    visits = np.bincount(np.concatenate(paths), minlength=60)
    for path in paths:
        for from_job, to_job in pairwise(path):
            transitions[[from_job, to_job], [to_job, from_job]] += 1
    scores = (
        transitions / (transitions.sum(axis=1, keepdims=True) + 20)
        + visits / visits.sum()
    )
    actual = recommendations.recommend_jobs(
        table(spark, "uid string, job_id double, ts timestamp", clicks)
    )
    actual = actual.orderBy("place").toPandas().groupby("uid").score.agg(list)
    for uid, path in enumerate(paths):
        assert actual[str(uid)] == pytest.approx(
            sorted(np.delete(scores[path].max(axis=0), path), reverse=True)[:5]
        )


def test_recommendations_beat_popularity_baseline(spark, large_data):
    recommended, train_jobs, test_jobs = validate_recommendations(spark, large_data)
    visitor_counts = Counter(job for seen in train_jobs.values() for job in seen)
    popular = sorted(visitor_counts, key=lambda job: (-visitor_counts[job], job))
    baseline = {
        uid: set(islice((job for job in popular if job not in seen), 5))
        for uid, seen in train_jobs.items()
    }

    def count_hits(jobs_by_visitor):
        return sum(bool(jobs & test_jobs[uid]) for uid, jobs in jobs_by_visitor.items())

    assert count_hits(recommended) > count_hits(baseline)


def validate_forecast(spark, data_dir):
    """Validate the publisher-hour grid and actual clicks; return the forecast with the previous week's clicks."""
    clicks = sql_records("stored_clicks", data_dir)
    counts = Counter(
        (click["publisher_id"], click["second"] // 3600 * 3600) for click in clicks
    )
    start = int(pd.Timestamp(START).timestamp())
    publishers = {publisher for publisher, hour in counts if hour < start}
    df = queries.publisher_click_forecast(spark, data_dir).toArrow().to_pandas()
    keys = [
        (publisher, hour.timestamp())
        for publisher, hour in zip(df.publisher_id, df.hour_start)
    ]
    assert sorted(keys) == sorted(
        (p, hour) for p in publishers for hour in range(start, start + WEEK, 3600)
    )
    assert list(df.actual_clicks) == [counts[key] for key in keys]
    assert df.forecast.between(0, math.inf, inclusive="left").all()
    return df.assign(
        week_before=[counts[publisher, hour - WEEK] for publisher, hour in keys]
    )


def test_forecast_covers_full_week_for_all_edge_case_publishers(spark, awkward_data):
    validate_forecast(spark, awkward_data)


def test_forecast_beats_previous_week_and_zero_baselines(spark, large_data):
    df = validate_forecast(spark, large_data)
    model_sse, *baseline_sses = (
        ((pred - df.actual_clicks) ** 2).sum()
        for pred in (df.forecast, df.week_before, 0)
    )
    assert model_sse < min(baseline_sses)


def test_steady_traffic_forecast_ignores_spike_after_cutoff(spark, tmp_path):
    clicks = [event(second) for second in range(-10 * DAY, 0, 1800)] + [
        event(5) for _ in range(300)
    ]
    assert list(
        validate_forecast(spark, write_tables(tmp_path, tracking=clicks)).forecast
    ) == pytest.approx([2] * 168)


def test_forecast_is_robust_to_isolated_old_click(spark, large_data):
    tracking_df = read_table(spark, large_data, "tracking")
    top_publisher = (
        tracking_df.where("custom_track = 'click'")
        .select(mode("publisher_id"))
        .first()[0]
    )
    with_outlier_df = tracking_df.union(
        make_df(spark, "tracking", [event(-4 * WEEK, publisher_id=top_publisher)])
    )
    totals = [
        forecast.forecast_week(df, START.date()).toPandas().forecast.sum()
        for df in (tracking_df, with_outlier_df)
    ]
    assert totals[1] == pytest.approx(totals[0], rel=0.001)


def test_forecast_preserves_new_publisher_rate_and_includes_inactive_publishers(
    spark, tmp_path
):
    spans = {1.0: (-8 * WEEK, 0), 2.0: (-2 * DAY, 0), 3.0: (-8 * WEEK, -6 * WEEK)}
    clicks = [
        event(second, publisher_id=pub_id)
        for pub_id, span in spans.items()
        for second in range(*span, 3600)
    ]
    means = (
        validate_forecast(spark, write_tables(tmp_path, tracking=clicks))
        .groupby("publisher_id")
        .forecast.mean()
    )
    assert list(means[[1.0, 2.0]]) == pytest.approx([1, 1], rel=0.01)
    assert 0 < means[3.0] < 0.1


def validate_segments(spark, data_dir):
    """Validate the clustering features and return the jobs with their segments."""
    totals = (
        load_events(data_dir)
        .groupby("job_id")
        .agg(
            clicks=("is_click", "count"),
            spend=("cost", "sum"),
            a=("is_conversion", "count"),
            q=("is_qualified", "count"),
        )
    )
    totals = totals[totals.clicks > 0]
    jobs = (
        queries.job_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("job_id")
        .sort_index()
    )
    expected = totals.div(totals.clicks, axis=0).assign(clicks=np.log(totals.clicks))
    assert list(jobs.index) == list(expected.index)
    assert jobs.drop(columns="segment").to_numpy() == pytest.approx(expected.to_numpy())
    assert jobs.segment.between(0, 4).all()
    return jobs


def test_assigns_segment_to_all_edge_case_jobs(spark, awkward_data):
    validate_segments(spark, awkward_data)


def test_identical_jobs_share_a_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tracking=[event(0, job_id=job) for job in range(9)]
    )
    assert validate_segments(spark, data_dir).segment.nunique() == 1


def test_segmentation_handles_extreme_bids(spark, tmp_path):
    clicks = [
        event(0, job_id=job, bid=bid)
        for job, bid in enumerate([1.0, 2.0, 1e200, math.inf])
    ]
    validate_segments(spark, write_tables(tmp_path, tracking=clicks))


def test_segments_are_compact(spark, large_data):
    jobs = validate_segments(spark, large_data)
    features = jobs.drop(columns="segment")
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(jobs.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == jobs.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(jobs)), jobs.segment].sum()
        <= 0.6 * scaled_features.size
    )


@pytest.mark.parametrize("tables", ["awkward_data", "small_data"])
def test_recommended_bids_preserve_budgets_without_reducing_qualified_applications(
    spark, request, tables
):
    bids = (
        queries.bid_recommendations(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    campaigns = bids.groupby("campaign_id").sum()
    assert bids.recommended_bid.between(0, math.inf, inclusive="neither").all()
    assert list(campaigns.expected_spend) == pytest.approx(
        list(campaigns.current_spend)
    )
    assert (campaigns.expected_qualified >= campaigns.current_qualified - 1e-9).all()


def test_bids_shift_to_publisher_with_higher_qualification_rate(spark, planted_data):
    bids = (
        queries.bid_recommendations(spark, planted_data)
        .where("campaign_id = 1")
        .orderBy("publisher_id")
    )
    high_rate_multiplier, low_rate_multiplier = (
        row.recommended_bid / row.current_bid for row in bids.collect()
    )
    assert high_rate_multiplier > 1 > low_rate_multiplier


def test_only_bot_has_high_fraud_score(spark, planted_data):
    scores = (
        queries.click_fraud_scores(spark, planted_data)
        .toArrow()
        .to_pandas()
        .set_index("uid")
    )
    bot_scores = scores.loc["bot"]
    human_scores = scores.drop("bot")
    columns = ["score", "visitor_score", "publisher_score"]
    assert bot_scores[columns].min() > 0.99
    assert bot_scores.reason in ("timing", "repetition")
    assert human_scores[columns].to_numpy().max() < 0.05


def test_fraud_scores_cover_all_edge_case_visitor_publisher_pairs(spark, awkward_data):
    clicks = Counter(
        (click["uid"], click["publisher_id"])
        for click in sql_records("stored_clicks", awkward_data)
    )
    rows = queries.click_fraud_scores(spark, awkward_data).collect()
    assert {(row.uid, row.publisher_id): row.clicks for row in rows} == clicks
    assert all(0 <= row.score <= 1 for row in rows)


def test_anonymous_click_burst_raises_publisher_fraud_score(spark, tmp_path):
    baseline = [
        event(60 * n, uid=f"v{n}" if n % 41 else None, publisher_id=float(n % 4))
        for n in range(1200)
    ]
    bursts = [
        event(n, publisher_id=publisher)
        for publisher, size in ((3.0, 500), (9.0, 40))
        for n in range(size)
    ]
    rows = queries.click_fraud_scores(
        spark, write_tables(tmp_path, tracking=baseline + bursts)
    ).collect()
    scores = {row.publisher_id: row.publisher_score for row in rows}
    assert (
        max(scores[0.0], scores[1.0], scores[2.0]) < 0.02
        and scores[3.0] > 0.6
        and scores[9.0] > 0.99
    )
    assert {(row.uid, row.reason) for row in rows if row.score > 0.5} == {
        (None, "anonymity")
    }
