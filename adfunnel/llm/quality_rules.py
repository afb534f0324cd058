"""Heuristic quality rules as a short-circuit cascade, using only built-in DataFrame functions.

Each rule's cost and rejection rate are measured on a sample. The rules are then combined into one CASE expression,
ordered by descending rejections per second, so evaluation stops at the first rule that rejects a document.
The sample affects only the rule order, never which documents are kept. All expressions are row-level (no shuffle).
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    isnull,
    java_method,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adfunnel.llm.frames import temp_column_name, with_struct_fields
from adfunnel.llm.words import WORD_PATTERN

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_REPEAT_WINDOW = 3


class RuleEstimate(NamedTuple):
    name: str
    rejected_share: float
    nanoseconds: float


def standard_rules() -> dict[str, Column]:
    """Return language-independent rejection predicates on `text` and its base measures, keyed by rule name.

    The rules follow the published MassiveText and C4 filters, relaxed to allow long compound words and one duplicate
    line, such as a heading that is also the footer.
    """
    n_words = col("n_words")
    n_lines = col("n_lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    return {
        "word_length": ~col("word_chars").between(3 * n_words, 12 * n_words),
        "symbols": col("n_symbols") * 10 > n_words,
        "duplicate_lines": (col("n_dup_lines") - 1) * 10 > 3 * n_lines,
        "words_without_letters": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)") * 5
        > n_words,
        "capitals": count_matches(r"\p{Lu}{2,}") * 2 > n_words,
        "bullet_lines": count_matches(r"(?md)^[ \t]*+[-*•]") * 10 > 9 * n_lines,
        "ellipsis_lines": count_matches(r"(?md)(?:\.\.\.|…)[ \t\r]*+$") * 10
        > 3 * n_lines,
        "placeholder": col("text").rlike("(?i)lorem ipsum"),
    }


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_rows: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `with_base_measures` columns, overwriting columns of the same name.

    `rejected_by` is 'base' if `base_failed`, otherwise the first matching rule in the cascade, or null if none match.
    Rule order depends on timing, so the reported rule can vary between runs when several match. A rule that evaluates
    to null does not reject. Rules are profiled on about `sample_rows` documents.

    Null and empty texts have no words and fail the base check; long texts are not truncated. Rows are evaluated
    independently, so duplicate rows get the same result. Empty input returns an empty DataFrame.
    """
    rules = standard_rules() if rules is None else rules
    sample = docs.sample(
        fraction=min(sample_rows / max(docs.count(), 1), 1.0), seed=seed
    )
    cascade = when(col("base_failed"), "base")
    for estimate in rank_rules(
        with_base_measures(sample).filter(~col("base_failed")), rules
    ):
        cascade = cascade.when(rules[estimate.name], estimate.name)
    return (
        with_base_measures(docs)
        .withColumn("rejected_by", cascade)
        .withColumn("kept", isnull("rejected_by"))
    )


def rank_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[RuleEstimate]:
    """Estimate each rule's selectivity and cost on `sample`. Sort by most rejections per unit cost, then lowest cost."""
    if not rules:
        return []

    def timed_step(predicate: Column) -> Column:
        clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        return struct(
            coalesce(predicate, lit(False)).cast("int").alias("rejects"),
            clock.alias("finished"),
        )

    # Steps are evaluated left to right within a row, so the clock is read before and after each rule.
    timings = sample.select(
        array(*map(timed_step, [lit(False), *rules.values()])).alias("steps")
    )
    steps = [col("steps")[index] for index in range(len(rules) + 1)]
    aggregations = [
        struct(
            avg(current["rejects"]),
            percentile_approx(current["finished"] - previous["finished"], 0.5),
        )
        for previous, current in zip(steps, steps[1:])
    ]
    estimates = [
        RuleEstimate(name, rejection_rate or 0.0, max(median_ns or 0, 1))
        for name, (rejection_rate, median_ns) in zip(
            rules, timings.select(aggregations).first()
        )
    ]
    return sorted(
        estimates,
        key=lambda rule: (-rule.rejected_share / rule.nanoseconds, rule.nanoseconds),
    )


def with_base_measures(docs: DataFrame) -> DataFrame:
    """Add the following measures of `text`, splitting words on ASCII whitespace and lines on line feeds:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`).
    - `n_lines` (non-blank lines) and `n_dup_lines` (non-blank lines that duplicate an earlier line).
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `base_failed`: true if there are fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` are such repeats.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def compute_measures(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        measures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in measures.items())
        )

    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    # Explode a single-element array so Spark does not inline the whole expression into every filter on a measure.
    temp_col = temp_column_name()
    measured = with_struct_fields(
        docs.withColumn(
            temp_col, explode(array(_evaluate_once(tokenized, compute_measures)))
        ),
        col(temp_col),
    ).drop(temp_col)
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return measured.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside higher-order array functions."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated n-grams, by sorting n-gram hashes and comparing adjacent ones."""
    n_ngrams = size(words) - _REPEAT_WINDOW + 1

    def count_covered_words(ngrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            return ngrams[index]["hash"] == ngrams[index - 1]["hash"]

        def covered_positions(index: Column) -> Column:
            starts = ngrams[index - 1]["start"], ngrams[index]["start"]
            return array(
                *(
                    start + offset
                    for start in starts
                    for offset in range(_REPEAT_WINDOW)
                )
            )

        duplicate_indices = F.filter(sequence(lit(1), n_ngrams - 1), equals_previous)
        return size(
            array_distinct(flatten(transform(duplicate_indices, covered_positions)))
        )

    def hash_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(xxhash64(ngram_text).alias("hash"), start.alias("start"))

    ngrams = sort_array(transform(sequence(lit(0), n_ngrams - 1), hash_ngram))
    return when(n_ngrams > 1, _evaluate_once(ngrams, count_covered_words)).otherwise(0)
