"""Test context-tree weighting against its definition, and the word-frequency baseline against SQL."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from adfunnel.llm.context_tree import gram_log_probabilities
from adfunnel.llm.language_model import score_documents
from adfunnel.llm.queries import language_model_scores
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
)


def bit_contexts(text: str | None, depth: int) -> list[tuple[str, bytes, str]]:
    """Return a tuple per bit: the earlier bits of its byte, the preceding bytes (most recent first), and the bit."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    byte_contexts = [
        (f"{data[i]:08b}", data[i - depth : i][::-1]) for i in range(depth, len(data))
    ]
    return [
        (bits[:position], context, bits[position])
        for bits, context in byte_contexts
        for position in range(8)
    ]


def weighted_probability(observations: list[tuple[bytes, str]], depth: int) -> Fraction:
    """Compute the context-tree weighted probability of (context, bit) pairs directly from the definition."""
    kt_estimate, counts = Fraction(1), Counter()
    for _, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
    if depth == 0:
        return kt_estimate
    children = [
        [(context[1:], bit) for context, bit in observations if context[0] == byte]
        for byte in {context[0] for context, _ in observations}
    ]
    return (
        kt_estimate
        + math.prod(weighted_probability(child, depth - 1) for child in children)
    ) / 2


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(0, 1000), (2, 0), (3, 12)])
def test_scores_are_ratios_of_weighted_probabilities(spark, depth, broadcast_keys):
    texts = [
        "abab abab Abab",
        "the cat, the bat",
        "été abab",
        "",
        "a bat",
        "ZZ top",
        None,
    ]
    training_bits = [
        bit_context for text in texts[:4] for bit_context in bit_contexts(text, depth)
    ]
    result = collect_by_id(
        score_documents(
            documents(spark, texts), col("doc_id") >= 4, depth, broadcast_keys
        )
    )
    for doc_id, text in enumerate(texts):
        expected = 0.0
        for prefix, *observation in bit_contexts(text, depth):
            history = [
                tuple(rest)
                for training_prefix, *rest in training_bits
                if training_prefix == prefix
            ]
            expected += math.log10(
                weighted_probability([*history, observation], depth)
                / weighted_probability(history, depth)
            )
        assert result[doc_id]["score"] == pytest.approx(expected, rel=1e-8)
    assert (result[4]["n_tokens"], result[4]["n_known"], result[4]["train_tokens"]) == (
        3,
        2,
        13,
    )
    assert result[4]["base_score"] == pytest.approx(
        math.log10(1 / 20 * 2 / 20 * 5 / 20)
    )


def test_byte_probabilities_sum_to_one(spark):
    counts = {int.from_bytes(b"ab" + bytes([byte]), "little"): 0 for byte in range(256)}
    counts |= {
        int.from_bytes(gram, "little"): n
        for gram, n in ((b"abc", 10**9), (b"abd", 7), (b"xbc", 3))
    }
    grams = gram_log_probabilities(
        spark.createDataFrame(list(counts.items()), "gram long, n long"), 2
    ).collect()
    assert sum(
        10**log_prob for gram, log_prob in grams if gram % 256 == ord("a")
    ) == pytest.approx(1, abs=1e-12)


def test_sample_corpus_scores(spark, small_data):
    scores = language_model_scores(spark, small_data).toArrow()
    expected = run_sql(load_sql("word_frequency_scores"), small_data)
    assert_same_rows(scores.select(expected.column_names), expected)
    assert scores.to_pandas().query("held_out")["bits_per_byte"].median() < 3


def test_handles_edge_cases_without_training_data(spark):
    long_text = generate_text("long", 50_000)
    docs = with_extra_columns(
        make_documents(spark, [(None, "a b"), (1, None), (1, None), (2, long_text)]),
        "row",
        "key",
        "held_out",
    )
    result = score_documents(docs, lit(None).cast("boolean"), depth=1).collect()
    assert sorted((row.doc_id or 0, row.n_tokens) for row in result) == [
        (0, 3),
        (1, 1),
        (1, 1),
        (2, 50_001),
    ]
    assert {
        (row.held_out, row.n_known, row.train_tokens, row.base_score) for row in result
    } == {(True, 0, 0, 0.0)}
    assert [row.bits_per_byte for row in result] == pytest.approx([8] * 4)


def test_empty_input(spark):
    assert score_documents(documents(spark, []), lit(False)).collect() == []
