"""Tests for repeated passage removal, checked against a brute-force n-gram search."""

import random

import pytest

from adfunnel.llm.queries import deduplicated_passages
from adfunnel.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    documents,
    generate_text,
    with_extra_columns,
    words_of,
)


def assert_matches_brute_force(result: dict, texts: dict, ngram_size: int) -> None:
    seen = set()
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
        row = result[doc_id]
        assert [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        ] == sorted(removed)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row["text"] == texts[doc_id]


@pytest.mark.parametrize(
    ("size", "seed_words", "block"), [(8, 2, 7), (9, 4, 10_000), (6, 6, 50)]
)
def test_removes_overlapping_repeats_across_batch_boundaries(
    spark, setting, size, seed_words, block
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(block))
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("abc", [5, 3, 1], k=rng.randrange(60))) for _ in range(80)
    ]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, texts), size, seed_words)
    )
    assert_matches_brute_force(result, dict(enumerate(texts)), size)


def test_matches_brute_force_on_sample_corpus(spark, small_data):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = collect_by_id(deduplicated_passages(spark, small_data))
    assert_matches_brute_force(result, texts, 50)
    assert any(row["n_removed"] for row in result.values())


def test_handles_edge_case_rows(spark):
    passage = generate_text("passage", 50)
    long_text = generate_text("long", 100_000)
    rows = [
        (1, f"{long_text}\n{passage}"),
        (2, f"before  {passage} \n after"),
        (2, f"before  {passage} \n after"),
        (3, None),
        (4, ""),
        (5, "again " * 300),
        (6, generate_text("twice", 60)),
        (6, generate_text("twice", 60) + " more"),
        (7, passage.rpartition(" ")[0]),
        (None, passage),
    ]
    result = remove_repeated_passages(
        with_extra_columns(make_documents(spark, rows), "document", "seed", "n_words")
    ).collect()
    modified = sorted(((row.doc_id or 0, row.text) for row in result if row.n_removed))
    assert modified == [(0, ""), (2, "before  after"), (2, "before  after")]
    assert {(row.doc_id, row.text) for row in result if not row.n_removed} == {
        rows[0],
        *rows[3:9],
    }
    assert {(row.document, row.seed, row["odd.name"]) for row in result} == {
        ("mine",) * 3
    }
    assert max(row.n_words for row in result) == 100_050


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
