"""Readers for input tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel import schemas
from adfunnel.session import configure

TABLE_SCHEMAS = {
    "tracking": schemas.TRACKING,
    "tracking_csv": schemas.EXPORT_LINES,
    "topic_messages": schemas.TOPIC,
    "jobs": schemas.JOBS,
    "job_csv": schemas.JOB_RECORDS,
    "job_changes": schemas.JOB_CHANGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `TABLE_SCHEMAS`, configuring the session as a side effect."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from `path`, starting with existing files."""
    return (
        configure(spark)
        .readStream.schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )
