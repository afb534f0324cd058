"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from adfunnel.scratch import (
    materialize_as_table,
    new_scratch_path,
    temporary_tables,
    write_and_read_back,
)
from adfunnel.session import configure

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_ID_SENTINEL = 2**63 - 1

# Composite key that identifies rows in the output of `keyed_texts`.
ROW_KEY = ["document", "text_hash"]


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library's session configuration and, unless already set, cap the Arrow batch size for long texts."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return configure(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in shared scratch storage. Spark deletes its shuffle files immediately."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_as_table(df)


def materialize_result(
    spark: SparkSession, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` in shared scratch storage, then delete its intermediate `staged` tables."""
    with temporary_tables():
        df = build()
        with _shuffle_cleanup_enabled(spark):
            return write_and_read_back(df, new_scratch_path(spark, name))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any with the same name."""
    name = temp_column_name()
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def _row_key() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)),
        xxhash64("text"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` with a non-null row key: `document` is the id, or the maximum long if the id is null,
    and `text_hash` distinguishes different texts that share an id."""
    return docs.select("doc_id", "text", *map(Column.alias, _row_key(), ROW_KEY))


def join_on_row_key(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `annotations` on the row key from `keyed_texts`, leaving the document columns unchanged."""
    temp_names = [temp_column_name() for _ in ROW_KEY]
    join_condition = [
        key_expr == col(name) for key_expr, name in zip(_row_key(), temp_names)
    ]
    return docs.join(
        annotations.withColumnsRenamed(dict(zip(ROW_KEY, temp_names))),
        join_condition,
        how,
    ).drop(*temp_names)
