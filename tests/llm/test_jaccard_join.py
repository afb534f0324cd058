"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from adfunnel.llm import jaccard_join
from adfunnel.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from adfunnel.llm.queries import near_duplicate_groups
from adfunnel.sql_specs import load_sql
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    documents,
    lower,
    generate_text,
    run_sql,
    with_extra_columns,
    words_of,
)


def shingles(text: str | None, size: int) -> frozenset:
    words = words_of(lower(text))
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(texts: list, similarity: SimilarityConfig) -> dict:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= similarity.ratio * len(a | b)
    }


def make_near_duplicate_texts() -> list[str]:
    """Generate texts derived from each other by a few edits, many with shared boilerplate, so that pairwise
    similarities fall on both sides of any threshold."""
    rng = random.Random(1)
    variants = [
        words_of(generate_text(seed, rng.choice([1, 3, 6, 12, 40, 90])))
        + words_of(generate_text(0, 9))
        for seed in range(25)
    ]
    for _ in range(300):
        words = list(rng.choice(variants))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = rng.choices(
                ["x", "Y", "y"], k=rng.randrange(3)
            )
        variants.append(words)
    rng.shuffle(variants)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(2, 0.5, max_matches=6)]
)
def test_groups_are_connected_components_of_similar_pairs(spark, similarity):
    texts = make_near_duplicate_texts()
    component_ids = list(range(len(texts)))
    for left_id, right_id in brute_force_similar_pairs(texts, similarity):
        merged = {component_ids[left_id], component_ids[right_id]}
        component_ids = [
            min(merged) if label in merged else label for label in component_ids
        ]
    result = collect_by_id(similarity_groups(documents(spark, texts), similarity))
    assert [
        result[doc_id]["component_id"] for doc_id in range(len(texts))
    ] == component_ids
    for doc_id, text in enumerate(texts):
        assert result[doc_id]["n_shingles"] == len(
            shingles(text, similarity.shingle_words)
        )


def test_pairs_and_membership_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    similarity = SimilarityConfig(3, 0.7)
    pairs, membership = similar_pairs(documents(spark, texts), similarity)
    shingle_sets = [shingles(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert sorted(membership.collect()) == list(enumerate(canonical_ids))
    expected = {
        pair: value
        for pair, value in brute_force_similar_pairs(texts, similarity).items()
        if set(pair) <= set(canonical_ids)
    }
    assert {
        (row.left_id, row.right_id): row.jaccard for row in pairs.collect()
    } == pytest.approx(expected)


def test_prefixes_are_extended_only_when_cost_decreases(spark):
    rows = [
        ("few more entries", [6, 9, 12, 15]),
        ("a long list follows", [6, 9000, 18_000, 27_000]),
    ]
    sets = spark.createDataFrame(rows, "name string, reached array<long>").withColumn(
        "size", lit(100)
    )
    match_counts = dict(
        sets.select(
            "name", jaccard_join._optimal_match_count(10_000, SimilarityConfig())
        ).collect()
    )
    assert match_counts == {"few more entries": 2, "a long list follows": 1}


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = jaccard_join._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    original_words = words_of(generate_text("original", 150))
    rng = random.Random(0)
    edits = [rng.sample(range(150), 2) for _ in range(1500)] + [[]]
    texts = [
        " ".join(
            "edit" if i in positions else word for i, word in enumerate(original_words)
        )
        for positions in edits
    ]
    groups = similarity_groups(documents(spark, texts), SimilarityConfig(4, 0.85))
    assert groups.filter("component_id = 0").count() == len(texts)
    assert sum(pair_counts) < 2 * len(texts)


def test_sample_corpus_matches_sql(spark, small_data):
    assert_same_rows(
        near_duplicate_groups(spark, small_data),
        run_sql(load_sql("near_duplicate_groups"), small_data),
    )


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two words"),
    (5, "two\tWORDS"),
    (5, "two\tWORDS"),
    (6, LONG_TEXT),
    (7, f"{LONG_TEXT} and an end"),
    (8, "a b c d"),
    (8, "a b c d"),
    (9, "a b c d e"),
    (10, "a b c x y"),
    (None, "two words"),
    (None, "all alone"),
]


def test_groups_handle_edge_cases_and_similarity_equal_to_threshold(spark):
    result = similarity_groups(
        with_extra_columns(make_documents(spark, EDGE_CASE_ROWS), "size", "group"),
        SimilarityConfig(1, 0.8),
    )
    actual = sorted(
        (row.doc_id or 0, row.component_id or 0) for row in result.collect()
    )
    expected_groups = {
        0: [0],
        1: [1],
        2: [2],
        3: [3],
        4: [0, 4, 5, 5],
        6: [6, 7],
        8: [8, 8, 9],
        10: [10],
    }
    assert actual == sorted(
        (doc_id, component)
        for component, ids in expected_groups.items()
        for doc_id in ids
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs = with_extra_columns(
        make_documents(spark, EDGE_CASE_ROWS), "document", "text_hash", "stays"
    )
    deduplicated_docs = drop_near_duplicates(docs, SimilarityConfig(1, 0.8))
    assert deduplicated_docs.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_docs.collect()) == [
        0,
        1,
        2,
        3,
        4,
        6,
        8,
        10,
    ]


def test_empty_input(spark):
    assert similarity_groups(documents(spark, [])).collect() == []
