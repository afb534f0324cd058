"""Test the quality ranker and toxicity network for numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from adfunnel.llm import toxicity_model
from adfunnel.llm.labelled import stratified_sample, clean_labels
from adfunnel.llm.quality_ranking import (
    fit_preferences,
    keep_above_quantile,
    score_quality,
    train_quality_ranker,
)
from adfunnel.llm.queries import quality_scores, toxicity_scores
from adfunnel.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from adfunnel.llm.toxicity_model import NetworkSettings
from adfunnel.llm.word_windows import WordWindows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    documents,
    make_labels,
    generate_text,
    with_extra_columns,
)


@pytest.mark.parametrize(
    ("query", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_accuracy(spark, large_data, query, label):
    scores = query(spark, large_data).toPandas()
    assert len(scores) == 10_000 and scores["score"].between(0, 1).all()
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{large_data}/labels.parquet")
    )
    recalls = (held_out["predicted"] == held_out[label]).groupby(held_out[label]).mean()
    assert recalls.min() > 0.9 and recalls.mean() > 0.95


def test_stratified_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [f"text {i}" for i in range(100)])
    labels = make_labels(
        spark, "toxic", [(i, int(i < 3)) for i in range(200)] + [(5, None), (6, 7)]
    )
    variants = docs, docs.union(docs).repartition(7)
    samples = [
        sorted(stratified_sample(df, clean_labels(labels, "toxic"), 10, 0).collect())
        for df in variants
    ]
    assert samples[0] == samples[1]
    assert sorted(row.label for row in samples[0]) == [0] * 10 + [1] * 3


def test_fit_preferences_recovers_latent_ranking():
    rng = np.random.default_rng(0)
    features = rng.random((300, 3))
    true_strengths = 6 * features[:, 0] - 12 * np.abs(features[:, 1] - 0.5)
    left, right = rng.integers(300, size=(2, 6000))
    left_wins = rng.random(6000) < 1 / (
        1 + np.exp(true_strengths[right] - true_strengths[left])
    )
    ranker = fit_preferences(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert np.corrcoef(ranker.strengths(features), true_strengths)[0, 1] > 0.99


def test_quantile_cutoff_is_exact_and_keeps_ties(spark):
    scored = spark.createDataFrame(
        [(value,) for value in (1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0, 6.0)],
        "strength double",
    )
    kept_counts = [
        keep_above_quantile(scored, quantile).where("kept").count()
        for quantile in (0, 0.25, 0.5, 0.625, 1)
    ]
    assert kept_counts == [8, 6, 6, 3, 0]


def test_quality_scoring_handles_edge_cases(spark):
    # The low-quality texts are synthetic test data.
    texts = [
        generate_text(i, 60 + i).replace(" ", "$$$ " if i % 4 == 0 else " ")
        for i in range(80)
    ]
    labels = make_labels(
        spark,
        "quality",
        [(i, int(i % 4 > 0)) for i in range(81)] + [(1, 1), (2, None), (None, 0)],
    )
    ranker = train_quality_ranker(
        with_extra_columns(documents(spark, [*texts, None]), "label", "draw"), labels
    )
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text("a", 90)),
        (3, generate_text("a", 90)),
        (4, generate_text("b", 50) + " x$$$" * 200_000),
    ]
    result = collect_by_id(
        score_quality(with_extra_columns(make_documents(spark, rows), "score"), ranker)
    )
    assert 0 <= result[1]["score"] == result[2]["score"] <= 1
    assert (
        result[None]["score"] == result[3]["score"] > 0.8 and result[4]["score"] < 0.3
    )


def test_classifiers_return_prior_without_training_examples(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["some words"])
    ranker = train_quality_ranker(empty_docs, make_labels(spark, "quality", []))
    assert score_quality(docs, ranker).first().score == pytest.approx(0.5)
    assert keep_above_quantile(score_quality(empty_docs, ranker), 0.5).collect() == []
    assert score_toxicity(
        docs, train_toxicity(empty_docs, make_labels(spark, "toxic", []))
    ).first().score == pytest.approx(0.1)
    model = train_toxicity(docs, make_labels(spark, "toxic", [(0, 0)]))
    assert score_toxicity(docs, model).first().score == pytest.approx(0.05)
    assert drop_toxic(empty_docs, model).collect() == []


def test_windows_overlap_and_cover_every_word():
    windows = WordWindows([b"a b c d e f g h", b"", b"i j"], size=4, stride=3)
    word_ids, masks = windows.take(slice(None))
    assert [ids[mask].tolist() for ids, mask in zip(word_ids.T, masks.T)] == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [8, 9],
    ]
    assert windows.bounds.tolist() == [0, 3, 3, 4]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = [b"one two three four five six", b"two ones", b"three fours five"]
    is_toxic = np.array([True, False, False])
    settings = NetworkSettings(
        window=5,
        stride=5,
        embedding_size=2,
        units=3,
        steps_per_pass=1,
        windows_per_document=2,
    )
    model = toxicity_model.fit_toxicity(texts, is_toxic, 0.5, settings)
    model.weights.update(
        {
            name: rng.normal(0, 0.5, values.shape)
            for name, values in model.weights.items()
        }
    )
    windows = WordWindows(texts, 5, 5)
    gradients = toxicity_model.loss_gradients(
        model, model.usage(windows), *windows.take([0, 1, 2, 2, 3, 3]), is_toxic
    )

    def compute_loss() -> float:
        scores = model.scores(texts)
        return -np.log(np.where(is_toxic, scores, 1 - scores)).mean()

    for name, values in model.weights.items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        ), name


def test_detects_toxicity_at_any_position_in_edge_case_rows(spark):
    # The insults are invented words used only for testing.
    insults = ["grobnik", "grobniks", "vlurk", "vlurkish"]
    texts = [
        f"{generate_text(i, 70)} {insults[i // 3 % 4] if i % 3 == 0 else ''} {generate_text(-i, 40)}"
        for i in range(240)
    ]
    labels = make_labels(
        spark,
        "toxic",
        [(i, int(i % 3 == 0)) for i in range(242)] + [(1, None), (None, 1), (3, 1)],
    )
    model = train_toxicity(
        with_extra_columns(documents(spark, [*texts, None, "?!"]), "label"), labels
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text('long', 100_000)} Vlurk!"),
        (4, generate_text("long", 100_000)),
        (5, f"you grobnikest {generate_text('x', 30)}"),
        (None, "grobnik"),
        (6, generate_text("y", 30)),
        (6, generate_text("y", 30)),
    ]
    docs = with_extra_columns(make_documents(spark, rows), "score")
    non_toxic_docs = drop_toxic(docs, model)
    assert non_toxic_docs.columns == docs.columns
    assert sorted((row.doc_id, row.score) for row in non_toxic_docs.collect()) == [
        (doc_id, "mine") for doc_id in (1, 2, 4, 6, 6)
    ]
    assert score_toxicity(docs, model).where(col("score") == 0).count() == 2
