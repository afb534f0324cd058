"""Test hierarchical token budgets against hand-computed values, and document selection against a plain sort."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from adfunnel.llm.mixing import MixLevel, MixRecipe, mix_sources, plan_mix
from adfunnel.llm.queries import MIX_LEVELS, training_mix
from tests.llm.corpus import (
    make_documents,
    documents,
    generate_text,
    with_extra_columns,
    words_of,
)

LEVELS = (
    MixLevel(
        "source",
        {"books": 3, "web": 1},
        groups={"books": ["novels", "poems"]},
        rest="web",
    ),
    MixLevel("lang", {"xx": 0}),
    MixLevel("source"),
)


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, [15, 15, 30, 20, 0]),
        # English poems are exhausted. English novels cover the shortfall; German novels and web are unaffected.
        (400, [130, 20, 150, 100, 0]),
        # All English books are exhausted, so German books cover the shortfall.
        (800, [200, 20, 380, 200, 0]),
        # Web exceeds its weighted share only once all books are exhausted.
        (2000, [200, 20, 500, 1280, 0]),
        (10**9, [200, 20, 500, 5000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    leaves = [("en", "novels", 200), ("en", "poems", 20), ("de", "novels", 500)]
    leaves += [("en", "blogs", 5000), ("xx", "ads", 9)]
    docs = spark.createDataFrame(leaves, "lang string, source string, size long")
    plan = plan_mix(docs, MixRecipe(LEVELS, total_tokens=total, token_column="size"))
    budgets = {tuple(row.path[1:]): row.budget for row in plan.collect()}
    assert [budgets[leaf[:2]] for leaf in leaves] == expected


def test_each_leaf_fills_budget_in_epoch_and_hash_order(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    recipe = MixRecipe(MIX_LEVELS, max_epochs=3)
    epoch_hashes = array(
        *(
            xxhash64(lit(0), lit(n).cast("long"), xxhash64("doc_id", "text"))
            for n in range(3)
        )
    )
    candidates_by_leaf = defaultdict(list)
    for path, doc_id, text, doc_hashes in docs.select(
        recipe.path(), "doc_id", "text", epoch_hashes
    ).collect():
        candidates_by_leaf[tuple(path)] += [
            (epoch, doc_hash, doc_id, len(words_of(text)))
            for epoch, doc_hash in enumerate(doc_hashes)
        ]
    expected = []
    plan = plan_mix(docs, recipe).collect()
    for leaf in plan:
        remaining_budget = leaf.budget
        for epoch, _, doc_id, n_tokens in sorted(candidates_by_leaf[tuple(leaf.path)]):
            expected += [(doc_id, epoch)] * (remaining_budget > 0)
            remaining_budget -= n_tokens
    mix = training_mix(spark, small_data)
    assert sorted(mix.select("doc_id", "epoch").collect()) == sorted(expected)
    assert sum(leaf.budget for leaf in plan) == pytest.approx(
        sum(leaf.supply for leaf in plan), abs=len(plan)
    )
    assert "Python" not in mix._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_cases(spark):
    rows = [
        (None, "no id here", None, None),
        (1, "twice the same", "en", "poems"),
        (1, "twice the same", "en", "poems"),
        (2, None, "en", "poems"),
        (3, generate_text("long", 100_000), "de", None),
        (4, "", "fr", "blogs"),
        (5, "an excluded language", "xx", "blogs"),
    ]
    docs = with_extra_columns(make_documents(spark, rows), "path", "epochs", "epoch")
    mix = mix_sources(docs, MixRecipe(LEVELS, corpus_share=9, max_epochs=2))
    assert mix.columns == docs.columns
    actual = sorted((row.epoch, row.doc_id or 0, row.path) for row in mix.collect())
    assert actual == [
        (epoch, doc_id, "mine") for epoch in (0, 1) for doc_id in (0, 1, 1, 2, 3)
    ]
    assert (
        mix_sources(
            docs.filter("doc_id = 1"), MixRecipe(LEVELS, total_tokens=1)
        ).count()
        == 2
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), MixRecipe(LEVELS)).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        MixLevel("lang", {"en": -1})
