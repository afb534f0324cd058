"""Corpus operators with production settings, run on a directory containing `documents`, `labels` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from adfunnel.llm.decontamination import find_contamination
from adfunnel.llm.frames import read_corpus_table, staged
from adfunnel.llm.jaccard_join import SimilarityConfig, similarity_groups
from adfunnel.llm.labelled import in_fold, positive_rate, clean_labels
from adfunnel.llm.language_model import score_documents
from adfunnel.llm.mixing import MixLevel, MixRecipe, mix_sources
from adfunnel.llm.quality_ranking import (
    keep_above_quantile,
    score_quality,
    train_quality_ranker,
)
from adfunnel.llm.quality_rules import apply_quality_rules
from adfunnel.llm.repeated_passages import remove_repeated_passages
from adfunnel.llm.sharding import assign_shards, repartition_by_shard
from adfunnel.llm.toxicity import score_toxicity, train_toxicity
from adfunnel.llm.toxicity_model import ToxicityModel

# The target mix. Sources are grouped into domains; unlisted sources default to web text.
MIX_LEVELS = (
    MixLevel(
        "source",
        weights={"web": 5, "books": 3, "science": 2},
        groups={
            "books": ["src1", "src2", "src3", "src4"],
            "science": ["src5", "src6", "src7"],
        },
        rest="web",
    ),
    MixLevel("lang", weights={"en": 8, "de": 4, "fr": 4, "es": 4}, default_weight=1),
    MixLevel("source"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_label_held_out() -> Column:
    return in_fold("doc_id", folds=5, fold=0)


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def _predictions(scored: DataFrame, threshold: float, *extra_cols: str) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted,
        *extra_cols
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, holding out one of five folds."""
    return train_toxicity(
        _read_documents(spark, data_dir), _training_labels(spark, data_dir)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that also occur in an earlier document."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    `kept` is false for the lowest-ranked documents, using the negative label rate as the cutoff quantile.
    """
    docs = _read_documents(spark, data_dir)
    labels = _training_labels(spark, data_dir)
    scored = staged(
        score_quality(docs, train_quality_ranker(docs, labels)).select(
            "doc_id", "strength", "score"
        )
    )
    negative_rate = 1 - positive_rate(clean_labels(labels, "quality"))
    return _predictions(
        keep_above_quantile(scored, negative_rate), 0.3, "strength", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    return _predictions(
        score_toxicity(
            _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
        ),
        0.5,
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the target mix with a token budget equal to the corpus size and at most three epochs per document."""
    return mix_sources(
        _read_documents(spark, data_dir),
        MixRecipe(MIX_LEVELS, corpus_share=1.0, max_epochs=3),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and summarise the matched items."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures and whether it passes the base check and the standard rules."""
    measure_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *measure_cols, "base_failed", "kept"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 64 shards and repartition by shard."""
    return repartition_by_shard(assign_shards(_read_documents(spark, data_dir)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on the corpus, holding out one of seven folds."""
    return score_documents(
        _read_documents(spark, data_dir), held_out=in_fold("doc_id", folds=7, fold=2)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group, linking pairs whose four-word shingles have Jaccard similarity >= 0.85."""
    return similarity_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )
