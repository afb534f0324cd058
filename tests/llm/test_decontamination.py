"""Test benchmark decontamination against a brute-force comparison of every pair of positions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adfunnel.llm.decontamination import decontaminate, find_contamination
from adfunnel.llm.queries import benchmark_contamination
from adfunnel.sql_specs import load_sql
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_benchmark,
    collect_by_id,
    make_documents,
    documents,
    generate_text,
    run_sql,
    with_extra_columns,
)


def longest_matches(words: list, item: list, window: int):
    for start in range(len(words)):
        for item_start in range(len(item)):
            pairs = zip([*words[start:], "end"], [*item[item_start:], "other end"])
            length = next(
                i
                for i, (doc_word, item_word) in enumerate(pairs)
                if doc_word != item_word
            )
            is_continuation = (
                start and item_start and words[start - 1] == item[item_start - 1]
            )
            if length >= min(window, len(item)) and not is_continuation:
                yield start, length, item_start


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 100, "block_bytes": 120}])
def test_matches_are_independent_of_shard_and_block_size(spark, limits):
    rng = random.Random(3)
    texts = [rng.choices("abcx", [6, 3, 2, 1], k=rng.randrange(50)) for _ in range(60)]
    items = [
        rng.choices("abc", [6, 3, 2], k=length)
        for length in (0, 3, 4, 5, 5, 8, 12, 12, 20, 20, 30, 30)
    ]
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    result = collect_by_id(
        find_contamination(
            documents(spark, map(" ".join, texts)), benchmark, window=5, **limits
        )
    )
    for doc_id, words in enumerate(texts):
        expected = sorted(
            (start, length, str(item_id), item_start)
            for item_id, item in enumerate(items)
            for start, length, item_start in longest_matches(words, item, 5)
        )
        row = result[doc_id]
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert row["n_hit"] == len(
            {
                start + offset
                for start, length, *_ in expected
                for offset in range(length)
            }
        )
        assert row["item_ids"] == sorted({match[2] for match in expected})
        assert row["longest_match"] == max((match[1] for match in expected), default=0)


def test_sample_corpus_matches_sql(spark, small_data):
    expected = run_sql(load_sql("benchmark_contamination"), small_data)
    assert_same_rows(benchmark_contamination(spark, small_data), expected)
    assert any(expected["contaminated"].to_pylist())


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 16}])
def test_handles_edge_cases(spark, limits):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text('long', 200_000)} WHAT-is, 2+2?"),
        (4, "what is 2"),
        (5, "2 what is"),
        (6, "nameless ÉTÉ"),
        (7, "nameless été"),
        (None, "what is 2 2"),
        (None, "what is 2 2"),
    ]
    docs = with_extra_columns(make_documents(spark, rows), "matches", "n_words")
    benchmark = make_benchmark(
        spark,
        [(9, "What is 2 + 2?")] * 2 + [(None, "Nameless été"), (1, None), (2, "?!")],
    )
    contaminated_rows = (
        find_contamination(docs, benchmark, **limits).filter("contaminated").collect()
    )
    assert sorted(
        (row.doc_id or 0, row.n_hit, row.item_ids) for row in contaminated_rows
    ) == [
        (0, 4, ["9"]),
        (0, 4, ["9"]),
        (3, 4, ["9"]),
        (7, 2, []),
    ]
    assert_same_rows(
        decontaminate(docs, benchmark, **limits),
        docs.filter("doc_id IN (1, 2, 4, 5, 6)"),
    )


def test_additional_blocks_materialize_only_matches(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("**/table-*"))
    items = [generate_text(f"item {i}", 12) for i in range(3)]
    docs = documents(spark, [*items, *(generate_text(i, 30) for i in range(50))])
    assert (
        decontaminate(
            docs,
            make_benchmark(spark, enumerate(items)),
            block_bytes=max(map(len, items)) + 1,
        ).count()
        == 50
    )
    new_tables = [
        pq.read_table(path)
        for path in set(checkpoint_dir.glob("**/table-*")) - existing_paths
    ]
    assert new_tables and all(
        table.num_rows < len(items) and "text" not in table.column_names
        for table in new_tables
    )


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["some text", None]), make_benchmark(spark, [])
        ).count()
        == 2
    )
    assert (
        find_contamination(
            documents(spark, []), make_benchmark(spark, [(1, "text")])
        ).collect()
        == []
    )
