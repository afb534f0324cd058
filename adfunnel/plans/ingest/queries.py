"""Entry points that run ingestion and publishing on a directory of tables. Each writes to a new scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adfunnel.functions.event_time import is_time_uuid
from adfunnel.operators.events import message_members
from adfunnel.plans.ingest.job_table import (
    CDC_COLUMNS,
    merge_job_changes,
    ownership_periods,
)
from adfunnel.plans.ingest.publishing import (
    ChangePublisher,
    import_and_publish,
    publish_table,
)
from adfunnel.plans.ingest.raw_events import import_exports, import_load_by_load
from adfunnel.plans.ingest.retention import archive_expired_events
from adfunnel.schemas import EVENT_FIELDS, EVENT_VALUES
from adfunnel.sources.exports import parse_latest_rows
from adfunnel.sources.raw_store import KEYSPACE, TABLE, FolderStore, set_up_raw_store
from adfunnel.sources.tables import read_table, read_tables
from adfunnel.sources.versioned_table import VersionedTable
from adfunnel.sources.warehouse import Warehouse


def tracking_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a new raw event table, and return that table."""
    warehouse = Warehouse.scratch(spark)
    import_exports(
        read_table(spark, data_dir, "tracking_csv"),
        warehouse.raw_events,
        warehouse.rejected_lines,
    )
    return warehouse.raw_events.read()


def tracking_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into a copy of the raw event table, one daily load at a time."""
    tracking, lines = read_tables(spark, data_dir, "tracking", "tracking_csv")
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.upsert(tracking)
    import_load_by_load(lines, warehouse.raw_events, warehouse.rejected_lines)
    return warehouse.raw_events.read()


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw event table, and read back each message's parsed fields and raw payload."""
    warehouse = Warehouse.scratch(spark)
    publish_table(
        read_table(spark, data_dir, "tracking"),
        warehouse.topic,
        warehouse.unpublished_rows,
        "full",
    )
    messages = message_members(warehouse.topic.read())
    return messages.select(
        "create_time", *EVENT_FIELDS, col("msg_value").cast("string")
    )


def daily_import_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exports into a copy of the raw event table, publish the full table, and return the messages."""
    tracking, lines = read_tables(spark, data_dir, "tracking", "tracking_csv")
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.upsert(tracking)
    import_and_publish(lines, warehouse, "daily")
    return message_members(warehouse.topic.read()).select("create_time", *EVENT_FIELDS)


def publish_changed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish exported events that are new or changed relative to the raw event table, and return the messages."""
    tracking, lines = read_tables(spark, data_dir, "tracking", "tracking_csv")
    warehouse = Warehouse.scratch(spark)
    publisher = ChangePublisher(spark, warehouse.path("change_feed"), warehouse.topic)
    publisher.record(tracking)
    publisher.publish(parse_latest_rows(lines))
    change_kinds = publisher.outbox.read().select("create_time", "change_kind")
    messages = message_members(warehouse.topic.read())
    return messages.join(change_kinds, "create_time").select(
        "create_time", "change_kind", *EVENT_FIELDS
    )


def job_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC log into a copy of the job table, leaving one current row per job."""
    jobs, changes = read_tables(spark, data_dir, "jobs", "job_changes")
    table = Warehouse.scratch(spark).jobs
    table.create(jobs.select(*CDC_COLUMNS))
    merge_job_changes(table, changes)
    return table.read()


def job_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ownership history of each job."""
    history = VersionedTable(
        spark, Warehouse.scratch(spark).path("job_company_history")
    )
    history.replace(
        ownership_periods(*read_tables(spark, data_dir, "jobs", "job_changes"))
    )
    return history.read()


def raw_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up an empty raw event store, load the events with a valid key, rerun setup, and describe the table."""
    store = FolderStore(spark, Warehouse.scratch(spark).path("raw_store"))
    set_up_raw_store(store).upsert(
        read_table(spark, data_dir, "tracking").filter(is_time_uuid(col("create_time")))
    )
    set_up_raw_store(store)
    return store.describe(KEYSPACE, TABLE)


def raw_table_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 18)
) -> DataFrame:
    """Archive expired events from a copy of the raw table, dropping visitor data, and return both tables' rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_events.upsert(read_table(spark, data_dir, "tracking"))
    archive_expired_events(warehouse.raw_events, warehouse.archive, cutoff)
    retained = warehouse.raw_events.read().withColumn("stored_in", lit("raw"))
    archived = warehouse.archive.read().withColumn("stored_in", lit("archive"))
    all_events = retained.unionByName(archived, allowMissingColumns=True)
    return all_events.select("create_time", "stored_in", *EVENT_VALUES, "uid", "id")
