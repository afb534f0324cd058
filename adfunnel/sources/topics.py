"""Event topics backed by Kafka, or by a Parquet directory used as an archive or substitute."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from adfunnel.schemas import TOPIC
from adfunnel.sources.append_table import AppendTable
from adfunnel.sources.files import Folder
from adfunnel.sources.tables import stream_parquet


class Topic(Protocol):
    """Interface for consuming from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Read all messages in the topic with the `TOPIC` schema."""

    def read_stream(self) -> DataFrame:
        """Stream messages with the `TOPIC` schema, starting from the earliest."""

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        """Publish `msg_key`, `msg_value` rows. `batch_id` identifies the batch so that retries can be detected."""


class FolderTopic:
    """A file-based topic. Batches are published atomically and exactly once; messages have null offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._table = AppendTable(spark, path, TOPIC)

    def read(self) -> DataFrame:
        return self._table.read()

    def read_stream(self) -> DataFrame:
        # A consumer may start before the first batch is published.
        if not self._folder.exists():
            self._folder.create()
        return stream_parquet(self._table.spark, self._table.path, TOPIC)

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        metadata_columns = {
            "msg_offset": lit(None).cast("long"),
            "msg_partition": lit(None).cast("int"),
            "appended_at": current_timestamp(),
        }
        self._table.append(messages_df.withColumns(metadata_columns), batch_id)


class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath; `options` are passed through to it.

    Spark's Kafka sink has at-least-once delivery. Run the report stream with `drop_replays` to deduplicate events.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        connection_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.write_options = {"topic": name, **connection_options}
        self.read_options = {
            "subscribe": name,
            # Start from the earliest offset and skip offsets that are no longer available.
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Split a hot partition's offset range across multiple tasks.
            "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
            **connection_options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def read_stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(self, messages_df: DataFrame, batch_id: str) -> None:
        to_kafka_records(messages_df).write.save(
            format="kafka", mode="append", **self.write_options
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the `TOPIC` schema."""
    return records_df.select("offset", "partition", "timestamp", "value").toDF(
        *TOPIC.names
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. Keying by event rather than by job avoids partition skew."""
    return messages_df.select("msg_key", "msg_value").toDF("key", "value")
