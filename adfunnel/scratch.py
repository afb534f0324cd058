"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import is_local
from adfunnel.sources.files import ManagedFolder

# Cleanup callbacks for the innermost `temporary_tables` context.
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _shared_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="adfunnel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared scratch storage, truncating its lineage."""
    _shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that the optimizer has accurate size statistics.

    A checkpoint (see `materialize`) retains the original size estimate, which can hide that one side of a join is
    small. When a loop joins a DataFrame with one derived from it, the estimate is also squared on every iteration,
    until computing the estimate itself stalls the planner.
    """
    folder = ManagedFolder(df.sparkSession, _shared_root(df.sparkSession), "table-")
    if cleanup := _cleanup.get():
        cleanup.callback(folder.delete)
    return write_and_read_back(df, folder.path)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, even on error, delete the tables this thread created with `materialize_as_table` in the context."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
