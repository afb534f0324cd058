"""JDBC storage for the job and report tables.

Data is always transferred directly between executors and the database. Writes go to a staging table and are then
published with a single statement, so task and batch retries cannot insert duplicates.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, when

from adfunnel.functions.measures import is_finite
from adfunnel.schemas import REPORT_COUNTS
from adfunnel.scratch import materialize_as_table
from adfunnel.sources.append_table import BatchTarget

_STAGING_ATTEMPTS = 3

# Report table schema expected by database consumers. The four count columns are stored as text.
_REPORT_COLUMNS = {
    "job_id": "DOUBLE PRECISION NOT NULL",
    "ts": "TIMESTAMP",
    "dates": "DATE",
    "hours": "INTEGER",
    "publisher_id": "DOUBLE PRECISION",
    "campaign_id": "DOUBLE PRECISION",
    "group_id": "DOUBLE PRECISION",
    "bid_set": "DOUBLE PRECISION",
    "clicks": "VARCHAR(255)",
    "spend_hour": "DOUBLE PRECISION",
    "conversion": "VARCHAR(255)",
    "qualified_application": "VARCHAR(255)",
    "disqualified_application": "VARCHAR(255)",
    "company_id": "INTEGER",
    "sources": "VARCHAR(255) NOT NULL",
}


class Database:
    """JDBC client for `url`. `properties` holds the credentials; `max_connections` limits concurrent tasks."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = max_connections
        self._properties = dict(properties or {})

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def first_row(self, query: str) -> list:
        """Execute a single-row query and return its values."""
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getObject(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def has_table(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            ).next()

    def quoted(self, column: str) -> str:
        """Quote a column name the same way as Spark's JDBC writer."""
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote_char}{column}{quote_char}"

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column `partition_column`."""
        quoted_column = self.quoted(partition_column)
        lower, upper = self.first_row(
            f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
        )
        return self.spark.read.option("fetchsize", 10_000).jdbc(
            self.url,
            table,
            partition_column,
            lower or 0,
            upper or 0,
            self.connections,
            properties=self._properties,
        )

    @contextmanager
    def staged(self, df: DataFrame, column_types: str | None = None) -> Iterator[str]:
        """Write `df` to a new staging table and yield its name. Drop the table on exit unless it was renamed.

        `df` must be materialized so that each task writes a deterministic partition, which it commits atomically.
        Matching row counts then guarantee an exact copy. The counts differ only if an executor was lost just after
        committing, in which case the write is retried with a new table.
        """
        expected_count = df.count()
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        for _ in range(_STAGING_ATTEMPTS):
            table = f"staging_{uuid.uuid4().hex}"
            try:
                writer.jdbc(self.url, table, properties=self._properties)
                if self.first_row(f"SELECT COUNT(*) FROM {table}") == [expected_count]:
                    yield table
                    return
            finally:
                if self.has_table(table):
                    self.execute(f"DROP TABLE {table}")
        raise RuntimeError(
            f"could not stage {expected_count} rows exactly in {_STAGING_ATTEMPTS} attempts"
        )

    def _connect(self):
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for key, value in self._properties.items():
            jdbc_properties.setProperty(key, value)
        if driver_class := self._properties.get("driver"):
            # A JDBC driver added with --jars or --packages is visible only to Spark's class loader.
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            return (
                loader.loadClass(driver_class)
                .newInstance()
                .connect(self.url, jdbc_properties)
            )
        return java.sql.DriverManager.getConnection(self.url, jdbc_properties)


class DatabaseJobTable:
    """JDBC-backed job table."""

    def __init__(self, database: Database, table: str = "job"):
        self.database, self.table = database, table

    def create(self, df: DataFrame) -> bool:
        """Atomically create the table from `df` if it does not exist. Return whether it was created."""
        if self.database.has_table(self.table):
            return False
        is_derby = self.database.url.startswith("jdbc:derby")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self.database.staged(materialize_as_table(df)) as staging_table:
            self.database.execute(rename_sql.format(staging_table, self.table))
        return True

    def read(self) -> DataFrame:
        return self.database.read(self.table, "id")


class DatabaseReportTable:
    """JDBC-backed `BatchTarget` for the report. A second table tracks committed batches.

    The database rejects NaN and infinity, which would stall the stream. Rows with non-finite values are written
    unchanged to `quarantine` and inserted with those values set to null. Rows with a non-finite `job_id` are only
    quarantined, since that column is not nullable.
    """

    def __init__(
        self, database: Database, quarantine: BatchTarget, table: str = "result"
    ):
        self.database = database
        self.quarantine = quarantine
        self.table = table
        self._landed = f"{table}_batches"

    def create(self) -> None:
        columns = ", ".join(
            f"{self.database.quoted(name)} {sql_type}"
            for name, sql_type in _REPORT_COLUMNS.items()
        )
        for table, schema_ddl in (
            (self.table, columns),
            (self._landed, "batch VARCHAR(100) PRIMARY KEY"),
        ):
            if not self.database.has_table(table):
                self.database.execute(f"CREATE TABLE {table} ({schema_ddl})")

    def has(self, batch_id: str) -> bool:
        return self.database.first_row(
            f"SELECT COUNT(*) FROM {self._landed} WHERE batch = {_sql_literal(batch_id)}"
        ) == [1]

    def append(self, df: DataFrame, batch_id: str) -> None:
        if self.has(batch_id):
            return
        df = materialize_as_table(df)
        double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
        if not (
            non_finite_df := df.filter(~least(*map(is_finite, double_columns)))
        ).isEmpty():
            self.quarantine.append(non_finite_df, batch_id)
        cleaned_df = df.filter(col("job_id").isNull() | is_finite("job_id"))
        cleaned_df = cleaned_df.withColumns(
            {name: when(is_finite(name), col(name)) for name in double_columns}
        )
        columns = {name: self.database.quoted(name) for name in _REPORT_COLUMNS}
        select_exprs = [
            (
                f"TRIM(CAST({column} AS CHAR(20)))"
                if name in REPORT_COUNTS.values()
                else column
            )
            for name, column in columns.items()
        ]
        with self.database.staged(cleaned_df, "sources VARCHAR(255)") as staging_table:
            self.database.execute(
                f"INSERT INTO {self._landed} VALUES ({_sql_literal(batch_id)})",
                f"INSERT INTO {self.table} ({', '.join(columns.values())}) "
                f"SELECT {', '.join(select_exprs)} FROM {staging_table}",
            )

    def read(self) -> DataFrame:
        return self.database.read(self.table, "hours")


def _sql_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database in the driver JVM and drop it on exit.

    It needs no server and opens no port, so tasks can access it only in local mode.
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:adfunnel_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception with this SQLSTATE.
            if error.java_exception.getSQLState() != "08006":
                raise
