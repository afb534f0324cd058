"""Test the quality rule cascade and its base measures."""

import random
from collections import Counter

from pyspark.sql.functions import col, length, lit, raise_error, repeat, sha2, when

from adfunnel.llm.quality_rules import (
    apply_quality_rules,
    rank_rules,
    standard_rules,
    with_base_measures,
)
from adfunnel.llm.queries import quality_verdicts
from adfunnel.sql_specs import load_sql
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    documents,
    generate_text,
    run_sql,
    with_extra_columns,
    words_of,
)


def test_base_measures_match_reference_counts(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "b\t", "\n", "a\n", "#😀 ", " \r\n"], k=size))
        for size in range(60)
    ]
    result = collect_by_id(with_base_measures(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        words = words_of(text)
        lines = [line for line in text.split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": text.count("#"),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {
                    i + n
                    for i, trigram in enumerate(trigrams)
                    if counts[trigram] > 1
                    for n in range(3)
                }
            ),
        }
        assert expected.items() <= result[doc_id].items()


def test_each_rule_rejects_text_that_violates_it(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    words = words_of(generate_text("plain", 120))
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    texts = {
        None: f"home\n{' '.join(words)}\nhome",
        "base": " ".join(words[:49]),
        "word_length": " ".join(word * 4 for word in words),
        "symbols": "### ".join(words),
        "duplicate_lines": "\nhome\n".join(lines),
        "words_without_letters": " ".join(
            f"{word} {1000 + i}" for i, word in enumerate(words)
        ),
        "capitals": " ".join(words).upper(),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
        "placeholder": " ".join(["Lorem Ipsum", *words]),
    }
    result = collect_by_id(apply_quality_rules(documents(spark, texts.values())))
    assert [result[doc_id]["rejected_by"] for doc_id in range(len(texts))] == list(
        texts
    )
    assert [row["doc_id"] for row in result.values() if row["kept"]] == [0]
    assert standard_rules().keys() <= texts.keys()


def test_rules_are_ordered_by_rejections_per_cost(spark):
    costly_predicate = length(sha2(repeat("text", 2000), 256)) > 0
    rules = {
        "idle": col("doc_id") < 0,
        "costly": when(costly_predicate, col("doc_id") % 4 > 0),
        "cheap": col("doc_id") % 2 == 0,
    }
    ranked = rank_rules(
        documents(spark, [generate_text(seed, 100) for seed in range(200)]).repartition(
            2
        ),
        rules,
    )
    assert [(rule.name, rule.rejected_share) for rule in ranked] == [
        ("cheap", 0.5),
        ("costly", 0.75),
        ("idle", 0),
    ]
    assert ranked[1].nanoseconds > 10 * ranked[0].nanoseconds


def test_rules_short_circuit_after_rejection(spark):
    rules = {
        "fatal": when(
            col("n_words") < 50, raise_error(lit("evaluated")).cast("boolean")
        )
    }
    result = collect_by_id(
        apply_quality_rules(documents(spark, ["short", generate_text(1, 80)]), rules)
    )
    assert (result[0]["kept"], result[1]["kept"]) == (False, True)


def test_sample_corpus_matches_sql_without_python_udfs_or_shuffle(spark, small_data):
    verdicts = quality_verdicts(spark, small_data)
    assert_same_rows(verdicts, run_sql(load_sql("quality_verdicts"), small_data))
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_edge_cases(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text("long", 150_000)),
        (3, "again " * 100_000),
        (3, "again " * 100_000),
    ]
    result = apply_quality_rules(
        with_extra_columns(make_documents(spark, rows), "kept", "N_WORDS", "steps")
    )
    actual = sorted(
        (row.doc_id or 0, row.n_words, row.kept, row.steps) for row in result.collect()
    )
    assert actual == [
        (0, 0, False, "mine"),
        (1, 0, False, "mine"),
        (2, 150_000, True, "mine"),
    ] + 2 * [(3, 100_000, False, "mine")]
    assert result.filter("kept").count() == 1


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
