"""Holdout folds and size-limited samples of labelled documents for training classifiers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    xxhash64,
)

from adfunnel.llm.words import WORD_PATTERN


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of column `key` (as a string) modulo `folds` equals `fold`. True for null keys."""
    return coalesce(
        crc32(col(key).cast("string").cast("binary")) % folds == fold, lit(True)
    )


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` per `doc_id`. Values other than 0 and 1 are dropped, and conflicting labels resolve to 1."""
    label = col(column).cast("int")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def stratified_sample(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, seed: int
) -> DataFrame:
    """Sample up to `rows_per_label` documents per label, returning `doc_id`, `label`, `text` and sampling key `draw`.

    `labels` must come from `clean_labels`. The sample depends only on ids and `seed`, not on partitioning. Texts
    without words carry no training signal and are dropped. If an id has several texts, the maximum is used.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    keyed_labels = matched_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    strata = [
        keyed_labels.filter(col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(rows_per_label)
        for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(
        broadcast(reduce(DataFrame.union, strata)), "doc_id"
    )
    deduplicated = sample.groupBy("doc_id", "label", "draw").agg(
        F.max("text").alias("text")
    )
    return deduplicated.filter(col("text").rlike(WORD_PATTERN))


def positive_rate(labels: DataFrame, prior: float = 0.5) -> float:
    """Return the positive rate of `clean_labels` output, smoothed with `prior` as an extra row to avoid 0 and 1."""
    n_positive, n_total = labels.select(count_if(col("label") == 1), count("*")).first()
    return (n_positive + prior) / (n_total + 1)
