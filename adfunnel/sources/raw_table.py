"""Raw event table containing all tracking records, keyed by `create_time`."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from adfunnel.functions.event_time import key_time
from adfunnel.operators.keyed import latest_per_key
from adfunnel.schemas import TRACKING
from adfunnel.scratch import materialize
from adfunnel.sources.versioned_table import VersionedTable, distinct_dates


def event_date() -> Column:
    """Extract the UTC event date from the `create_time` key."""
    return to_date(key_time(col("create_time")))


def filter_by_event_dates(tracking_df: DataFrame, dates: Collection[str]) -> DataFrame:
    """Filter to the given event dates, for tables that are not partitioned by event date."""
    return tracking_df.filter(event_date().cast("string").isin(list(dates)))


class RawTable(Protocol):
    """Interface for reading and upserting raw events."""

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given event dates."""

    def upsert(self, df: DataFrame) -> list[str]:
        """Upsert `df`, fully replacing matched rows, and return its event dates. Keys in `df` must be unique."""


class ParquetRawTable:
    """A raw table partitioned by event date. The key encodes the date, so upserts touch only their own partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, "event_date")

    def version(self) -> int:
        return self._table.version()

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        return self._table.read(dates).drop("event_date")

    def dates_before(self, cutoff: date) -> list[str]:
        """Return the non-empty date partitions before `cutoff`. The partition for null event times sorts last."""
        return [day for day in self._table.folders() if day < cutoff.isoformat()]

    def remove_before(self, cutoff: date) -> list[str]:
        """Drop partitions before `cutoff` and return the directories left behind by `VersionedTable.drop_dates`."""
        return self._table.drop_dates(lambda day: day < cutoff.isoformat())

    def upsert(self, df: DataFrame) -> list[str]:
        return self._table.upsert(
            df.withColumn("event_date", event_date()), ["create_time"]
        )

    def keep_latest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert possibly out-of-order rows, keeping the latest existing or incoming row per key by `order_by`."""
        self._table.merge(
            df.withColumn("event_date", event_date()),
            lambda existing_df, incoming_df: latest_per_key(
                existing_df.union(incoming_df), ["create_time"], order_by
            ),
        )


class CassandraRawTable:
    """A Cassandra table with `create_time` as its primary key, which makes every append an upsert.

    Requires the Spark Cassandra connector on the classpath; `options` are passed through to it. See `raw_store` for
    creating the table.
    """

    _FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"keyspace": keyspace, "table": table, **(options or {})}

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        df = self.spark.read.load(format=self._FORMAT, **self.options).select(
            TRACKING.names
        )
        return df if dates is None else filter_by_event_dates(df, dates)

    def upsert(self, df: DataFrame) -> list[str]:
        df = materialize(df)
        df.write.save(format=self._FORMAT, mode="append", **self.options)
        return distinct_dates(df, event_date())
