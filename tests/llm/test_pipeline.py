"""Test the pipeline end to end, from documents to shards, with cases injected for each stage."""

from functools import partial
from pathlib import Path

import pytest

import corpus_pipeline
from adfunnel.llm.frames import materialize_result
from tests.llm.corpus import (
    make_benchmark,
    make_documents,
    make_labels,
    generate_text,
    with_extra_columns,
    words_of,
)


def write_corpus(
    spark, data_dir, rows: list, toxicity_labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": with_extra_columns(
            make_documents(spark, rows), "score", "epoch", "matches", "group"
        ),
        "labels": make_labels(spark, "toxic", toxicity_labels),
        "benchmark": make_benchmark(spark, benchmark_items),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    # The insult is an invented word used only for testing.
    texts = [
        f"{generate_text(i, 50)} {'grobnik' * (i % 4 == 0)} {generate_text(-i, 50)}"
        for i in range(200)
    ]
    texts += [
        texts[1],
        f"{texts[2]} and more",
        f"{generate_text('a', 40)} {generate_text('item', 12).upper()} {generate_text('b', 20_000)}",
    ]
    rows = [
        (i, text, ["en", "de", None][i % 3], f"src{i % 7}")
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[3],
        (None, generate_text("no id", 30), None, None),
        (300, None, "en", "src1"),
        (301, "", "en", "src1"),
    ]
    toxicity_labels = [(i, int(i % 4 == 0)) for i in range(150)]
    data_dir = write_corpus(
        spark, tmp_path, rows, toxicity_labels, [(1, generate_text("item", 12).upper())]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, data_dir))
        results[name] = docs.collect()
        assert docs.columns == columns + ["shard"] * (name == "sharding")

    ids = {
        name: sorted(-1 if row.doc_id is None else row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    clean_ids = [-1, *(i for i in range(200) if i % 4), 300, 301]
    assert ids["toxicity"] == sorted([*clean_ids, 3, 200, 201, 202])
    assert ids["near_duplicates"] == sorted([*clean_ids, 202])
    assert ids["decontamination"] == clean_ids
    token_counts = {
        name: sum(len(words_of(row.text)) for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert token_counts["mixing"] / token_counts["decontamination"] == pytest.approx(
        0.85, abs=0.05
    )
    assert ids["sharding"] == ids["mixing"] == sorted(set(ids["mixing"]))
    assert {
        (row.score, row.epoch, row.matches, row.group) for row in results["sharding"]
    } == {("mine",) * 4}


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("**/table-*"))
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
    assert set(checkpoint_dir.glob("**/table-*")) == existing_paths
