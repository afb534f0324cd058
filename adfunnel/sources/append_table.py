"""Append-only Parquet table with exactly-once writes, keyed by batch ID."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adfunnel.sources.files import Folder


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


class BatchTarget(Protocol):
    """Idempotent append sink for jobs that may be retried."""

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append `df` atomically, or do nothing if the batch is already committed."""


class AppendTable:
    """A `BatchTarget` with one subdirectory per batch, compatible with any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = Folder(spark, path)

    def create(self) -> None:
        self.append(empty_frame(self.spark, self.schema), "layout")

    def has(self, batch_id: str) -> bool:
        return self._folder.has(f"batch={batch_id}")

    def append(self, df: DataFrame, batch_id: str) -> None:
        if not self.has(batch_id):
            self._folder.add(
                f"batch={batch_id}", df.select(self.schema.names).write.parquet
            )

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the whole table or a single batch. The table is empty until the first batch is committed."""
        if not self._folder.exists():
            return empty_frame(self.spark, self.schema)
        path = (
            self.path if batch_id is None else self._folder.child(f"batch={batch_id}")
        )
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
