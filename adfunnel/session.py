"""SparkSession configuration required by the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_PLAIN_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Applied only to keys that are not already set on the session.
_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregation state can exceed the heap while a stream catches up on a backlog.
    _STATE_STORE: _ROCKSDB_STATE,
    # Merge events into sessions before the shuffle to reduce skew from very active visitors.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Additional defaults for the RocksDB state store.
_ROCKSDB_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Additional defaults for local mode, where the file system has atomic renames, checksums and fast listing.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": _PLAIN_CHECKPOINT_FILES,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}
_MIN_LOCAL_PARTITIONS = 8

# Static settings that cannot be changed after the session starts.
_LAUNCH_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints, since streams create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and loops repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply defaults to an existing session and force UTC, which the library uses for all dates and hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(_DEFAULTS)
    if spark.conf.get(_STATE_STORE, None) in (None, _ROCKSDB_STATE):
        defaults |= _ROCKSDB_DEFAULTS
    if is_local(spark):
        num_partitions = max(
            spark.sparkContext.defaultParallelism, _MIN_LOCAL_PARTITIONS
        )
        defaults |= _LOCAL_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("adfunnel").config(
        map=_LAUNCH_DEFAULTS | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
