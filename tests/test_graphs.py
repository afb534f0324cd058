"""Tests for the graph operators and the queries built on them, checked against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from adfunnel.operators import companions
from adfunnel.operators.companions import top_cooccurring_items
from adfunnel.operators.components import connected_components
from adfunnel.operators.random_walks import page_rank, hitting_probabilities
from adfunnel.plans.visitors.queries import job_navigation_rank, markov_attribution
from adfunnel.scratch import materialize_as_table
from tests.comparison import sorted_rows, sql_records
from tests.made_up import event, table, write_tables


def transition_matrix(nodes, weights):
    matrix = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def exact_page_rank(nodes, weights):
    matrix = transition_matrix(nodes, weights)
    matrix[matrix.sum(axis=1) == 0] = 1 / len(nodes)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, scores))


def events_by_visitor(events):
    events_by_uid = defaultdict(list)
    for row in sorted(events, key=lambda row: (row["second"], row["create_time"])):
        if row["uid"] is not None:
            events_by_uid[row["uid"]].append(row)
    return events_by_uid.values()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(3000), 3000)
    star = [(5000, leaf) for leaf in range(5001, 5200)]
    edges_df = table(
        spark, "left long, right long", [*pairwise(chain), *star, *star, (9000, 9000)]
    )
    components = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(range(5000, 5200)),
        {9000},
    ]


@pytest.mark.parametrize(
    ("narrow_size", "tile_size"), [(1, 7), (3, 2048), (1000, 2048)]
)
def test_cooccurrence_is_exact_for_any_basket_size_threshold(
    spark, narrow_size, tile_size
):
    rng = random.Random(2)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 4, 6, 25])) for _ in range(150)
    ] + [range(-5, 100)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        expected[item].append((item, other_item, count, len(expected[item]) + 1))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = top_cooccurring_items(
        table(spark, "basket int, item double", basket_items), 3, narrow_size, tile_size
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        row for ranked in expected.values() for row in ranked[:3]
    )


def test_materialized_rows_are_linear_in_item_count_for_large_baskets(
    spark, monkeypatch
):
    materialized_counts = []

    def spy_materialize(df):
        materialized_df = materialize_as_table(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(companions, "materialize_as_table", spy_materialize)
    incidence_matrix = np.random.default_rng(0).random((3000, 140)) < 0.3
    basket_items_df = table(
        spark, "item long, basket long", np.argwhere(incidence_matrix).tolist()
    )
    actual = (
        top_cooccurring_items(basket_items_df, 5)
        .orderBy("item", "place")
        .toArrow()["companion"]
        .to_numpy()
    )
    pair_counts = incidence_matrix.astype(float) @ incidence_matrix.T - 1000 * np.eye(
        len(incidence_matrix)
    )
    assert (
        actual.reshape(-1, 5) == np.argsort(-pair_counts, kind="stable")[:, :5]
    ).all()
    assert sum(materialized_counts) < 30 * len(incidence_matrix)


def test_page_rank_converges_on_cycle_with_tail_and_isolated_node(spark):
    nodes = list(range(14))
    weights = {**dict.fromkeys(pairwise(range(13)), 1), (12, 2): 3, (12, 11): 1}
    edges_df = table(
        spark,
        "source long, target long, weight long",
        [(*edge, n) for edge, n in weights.items()],
    )
    scores_df = page_rank(table(spark, "node long", zip(nodes)), edges_df)
    assert dict(scores_df.collect()) == pytest.approx(
        exact_page_rank(nodes, weights), rel=1e-7
    )


def test_navigation_rank_matches_exact_page_rank(spark, awkward_data):
    clicks = sql_records("stored_clicks", awkward_data)
    transitions = Counter(
        (previous["job_id"], current["job_id"])
        for visitor_clicks in events_by_visitor(clicks)
        for previous, current in pairwise(visitor_clicks)
        if previous["job_id"] != current["job_id"]
        and current["second"] - previous["second"] <= 1800
    )
    ranked = job_navigation_rank(spark, awkward_data).collect()
    expected = exact_page_rank(list({row["job_id"] for row in clicks}), transitions)
    assert {row.job_id: row.score for row in ranked} == pytest.approx(
        expected, rel=1e-7
    )
    assert all(
        row.moves_in
        == sum(n for (_, job), n in transitions.items() if job == row.job_id)
        for row in ranked
    )


@pytest.mark.parametrize("stays", [0, 4990])
def test_hitting_probabilities_of_chain_with_loops(spark, stays):
    transitions = [
        ("a", "b", 1),
        ("a", "lost", 9),
        ("b", "a", 1),
        ("b", "won", 9),
        ("b", "b", stays),
    ]
    probabilities_df = hitting_probabilities(
        table(spark, "source string, target string, weight long", transitions)
    )
    from_a = {
        row.target: row.chance
        for row in probabilities_df.collect()
        if row.source == "a"
    }
    assert from_a == pytest.approx({"a": 1, "b": 0.1, "won": 1 / 11, "lost": 10 / 11})


def test_hitting_probabilities_of_large_chain_with_slow_absorption(spark):
    weights = {}
    for u, v in zip(range(1, 1100, 2), range(2, 1101, 2)):
        weights |= {
            (0, u): u,
            (u, v): 5000,
            (v, u): 5000,
            (u, -1): 1,
            (v, -2): u % 7 + 1,
        }
    states = [*range(1101), -2, -1]
    expected_visits = np.linalg.inv(
        np.eye(len(states)) - transition_matrix(states, weights)
    )
    edges_df = table(
        spark,
        "source long, target long, weight long",
        [(*edge, n) for edge, n in weights.items()],
    )
    actual = np.zeros(expected_visits.shape)
    for source, target, probability in hitting_probabilities(edges_df).collect():
        actual[source, target] = probability
    assert np.allclose(actual, expected_visits / np.diag(expected_visits), rtol=1e-9)


def test_removal_effects_match_leave_one_publisher_out(spark, awkward_data):
    transitions = Counter()
    for visitor_events in events_by_visitor(sql_records("stored_events", awkward_data)):
        converted_at = min(
            (row["second"] for row in visitor_events if row["is_conversion"]),
            default=np.inf,
        )
        if path := [
            row["publisher_id"]
            for row in visitor_events
            if row["is_click"] and row["second"] <= converted_at
        ]:
            transitions.update(
                pairwise(
                    ["start", *path, "lost" if converted_at == np.inf else "applied"]
                )
            )
    publishers = list({source for source, _ in transitions} - {"start"})
    states = ["start", "applied", "lost", *publishers]

    def conversion_probability(removed_publisher=None):
        matrix = transition_matrix(
            states,
            {
                edge: n
                for edge, n in transitions.items()
                if edge[0] != removed_publisher
            },
        )
        return np.linalg.inv(np.eye(len(states)) - matrix)[0, 1]

    effects = {
        publisher: 1 - conversion_probability(publisher) / conversion_probability()
        for publisher in publishers
    }
    actual = markov_attribution(spark, awkward_data).collect()
    assert {row.publisher_id: row.removal_effect for row in actual} == pytest.approx(
        effects
    )
    assert all(
        row.credit_share == pytest.approx(row.removal_effect / sum(effects.values()))
        for row in actual
    )


def test_removal_effects_are_null_without_conversions(spark, tmp_path):
    data_dir = write_tables(tmp_path, tracking=[event(0, uid="a", publisher_id=4.0)])
    assert sorted_rows(markov_attribution(spark, data_dir)) == [(4.0, None, None)]
