"""Provision the raw event table in Cassandra or a file-based substitute."""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import DoubleType

from adfunnel.schemas import TRACKING
from adfunnel.sources.append_table import empty_frame
from adfunnel.sources.files import Folder
from adfunnel.sources.raw_table import CassandraRawTable, ParquetRawTable, RawTable

# Keyspace, table and replication settings used by existing deployments.
KEYSPACE, TABLE = "kafka_stream", "tracking"
SINGLE_REPLICA = {"class": "SimpleStrategy", "replication_factor": "1"}


class StoreColumn(NamedTuple):
    name: str
    store_type: str
    is_key: bool = False


RAW_COLUMNS = [
    StoreColumn("create_time", "timeuuid", is_key=True),
    *(
        StoreColumn(field.name, "double" if field.dataType == DoubleType() else "text")
        for field in TRACKING[1:]
    ),
]


class RawStore(Protocol):
    """Interface for provisioning a raw event store. Both operations leave existing objects unchanged."""

    def create_keyspace(self, keyspace: str, replication: Mapping[str, str]) -> None:
        """Create a keyspace with the given replication options."""

    def create_table(
        self, keyspace: str, table: str, columns: Sequence[StoreColumn]
    ) -> RawTable:
        """Create a table with a primary key in an existing keyspace and return it."""


def set_up_raw_store(
    store: RawStore,
    keyspace: str = KEYSPACE,
    table: str = TABLE,
    replication: Mapping[str, str] = SINGLE_REPLICA,
) -> RawTable:
    """Create the keyspace and raw event table if they do not exist, so that the initial load can succeed."""
    for name in (keyspace, table):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"not a name for a keyspace or table: {name!r}")
    store.create_keyspace(keyspace, replication)
    return store.create_table(keyspace, table, RAW_COLUMNS)


class CassandraStore:
    """A `RawStore` for the Cassandra cluster configured by the session's `spark.cassandra.*` settings.

    Statements run through `execute` if provided, and otherwise through the Spark Cassandra connector, which must
    be on the classpath.
    """

    def __init__(
        self, spark: SparkSession, execute: Callable[[str], object] | None = None
    ):
        self.spark, self._execute = spark, execute or self._through_connector

    def create_keyspace(self, keyspace: str, replication: Mapping[str, str]) -> None:
        options = ", ".join(
            f"{_cql_literal(option)}: {_cql_literal(value)}"
            for option, value in replication.items()
        )
        self._execute(
            f'CREATE KEYSPACE IF NOT EXISTS "{keyspace}" WITH replication = {{{options}}}'
        )

    def create_table(
        self, keyspace: str, table: str, columns: Sequence[StoreColumn]
    ) -> RawTable:
        schema_ddl = ", ".join(
            f"{column.name} {column.store_type}" for column in columns
        )
        primary_key = ", ".join(column.name for column in columns if column.is_key)
        self._execute(
            f'CREATE TABLE IF NOT EXISTS "{keyspace}"."{table}" ({schema_ddl}, PRIMARY KEY ({primary_key}))'
        )
        return CassandraRawTable(self.spark, keyspace, table)

    def _through_connector(self, statement: str) -> None:
        connector_class = (
            self.spark._jvm.com.datastax.spark.connector.cql.CassandraConnector
        )
        with closing(
            connector_class.apply(self.spark._jsc.getConf()).openSession()
        ) as session:
            session.execute(statement)


class FolderStore:
    """A file-based `RawStore` that saves keyspace and table definitions as JSON and data as `ParquetRawTable`s."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def create_keyspace(self, keyspace: str, replication: Mapping[str, str]) -> None:
        if not self._folder.has(f"{keyspace}.json"):
            self._folder.add_text(f"{keyspace}.json", json.dumps(dict(replication)))

    def create_table(
        self, keyspace: str, table: str, columns: Sequence[StoreColumn]
    ) -> RawTable:
        if not self._folder.has(f"{keyspace}.json"):
            raise FileNotFoundError(f"no keyspace {keyspace} in {self._folder.path}")
        raw_table = self._rows(keyspace, table)
        if not self._folder.has(f"{keyspace}/{table}.json"):
            raw_table.upsert(
                empty_frame(self.spark, TRACKING).select(
                    [column.name for column in columns]
                )
            )
            self._folder.add_text(f"{keyspace}/{table}.json", json.dumps(columns))
        return raw_table

    def replication(self, keyspace: str) -> dict[str, str]:
        return json.loads(self._folder.read_text(f"{keyspace}.json"))

    def describe(self, keyspace: str, table: str) -> DataFrame:
        """Return each column's definition, table row count (`stored_rows`) and non-null count (`stored_values`)."""
        column_defs = json.loads(self._folder.read_text(f"{keyspace}/{table}.json"))
        column_stats = [
            struct(
                *map(lit, (name, ordinal, store_type, is_key)), count("*"), count(name)
            )
            for ordinal, (name, store_type, is_key) in enumerate(column_defs, 1)
        ]
        stats_df = (
            self._rows(keyspace, table)
            .read()
            .agg(array(*column_stats).alias("lines"))
            .select(inline("lines"))
        )
        return stats_df.toDF(
            "column_name",
            "column_no",
            "store_type",
            "is_key",
            "stored_rows",
            "stored_values",
        )

    def _rows(self, keyspace: str, table: str) -> ParquetRawTable:
        return ParquetRawTable(self.spark, self._folder.child(f"{keyspace}/{table}"))


def _cql_literal(value: object) -> str:
    return "'" + str(value).replace("'", "''") + "'"
