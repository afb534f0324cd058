"""From raw documents to training shards: drop toxic ones, near duplicates and benchmark leaks, then mix and shard.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adfunnel import build_session
from adfunnel.llm.decontamination import decontaminate
from adfunnel.llm.frames import (
    configure_for_texts,
    read_corpus_table,
    temp_column_name,
    materialize_result,
)
from adfunnel.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from adfunnel.llm.mixing import MixRecipe, mix_sources
from adfunnel.llm.queries import MIX_LEVELS, toxicity_model
from adfunnel.llm.sharding import assign_shards, repartition_by_shard, write_shards
from adfunnel.llm.toxicity import drop_toxic

# Use a single epoch so that mixing doesn't reintroduce duplicates after deduplication.
MIX = MixRecipe(MIX_LEVELS, corpus_share=0.8, max_epochs=1)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`. Keeps null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster and one copy of duplicate rows. Keeps null and empty texts."""
    configure_for_texts(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a whole benchmark item or any of its word 10-grams. Keeps null and empty texts."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens to best match the target mix. A null language or source forms its own group."""
    configure_for_texts(spark)
    epoch_col = temp_column_name()
    return mix_sources(docs, MIX, epoch_col).drop(epoch_col)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard`, overwriting any existing column of that name, and repartition by shard."""
    return repartition_by_shard(assign_shards(docs))


# Every stage reads untruncated texts, returns empty output for empty input, and preserves columns regardless of name.
STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage.

    A stage's temporary tables are deleted once its result is written, so they do not accumulate in scratch storage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output).orderBy("shard").show(
        100
    )


if __name__ == "__main__":
    main()
