"""Apply the CDC log to the job table and derive job ownership history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, max_by, when

from adfunnel.operators.job_lookup import jobs_with_id
from adfunnel.operators.keyed import latest_per_key, top_per_key
from adfunnel.operators.sequences import Sequences
from adfunnel.sources.versioned_table import VersionedTable

# Job columns included in the CDC log.
CDC_COLUMNS = ("id", "company_id", "title")


def owner_after_change() -> Column:
    """Return the company that owns a job after a change, or null if the job is deleted or has no owner."""
    return when(col("op") != "delete", col("company_id"))


def change_history(changes: DataFrame, name: str, value: Column) -> DataFrame:
    """Return one row per `job_id` and change time `ts`, with `value` from its last change aliased as `name`."""
    by_job_ts = jobs_with_id(changes).groupBy("job_id", col("changed_at").alias("ts"))
    return by_job_ts.agg(max_by(value, "change_id").alias(name))


def apply_changes(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert or delete all rows for each ID using its latest change. Tolerates duplicate and out-of-order changes."""
    latest = latest_per_key(
        changes.dropna(subset="id"), ["id"], ["changed_at", "change_id"]
    )
    unchanged = jobs.select(*CDC_COLUMNS).join(
        latest.select("id").hint("rebalance"), "id", "left_anti"
    )
    return unchanged.unionByName(
        latest.filter(col("op") != "delete").select(*CDC_COLUMNS)
    )


def deduplicate_jobs(jobs: DataFrame) -> DataFrame:
    """Keep the first row per ID, ordered by company ID and then title, with nulls last."""
    order_by = [asc_nulls_last("company_id"), asc_nulls_last("title")]
    return top_per_key(jobs.dropna(subset="id"), ["id"], order_by, 1).drop("place")


def merge_job_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Merge the CDC log into a stored job table, leaving one current row per job. The merge is idempotent."""
    table.replace(apply_changes(deduplicate_jobs(table.read()), changes))


def ownership_periods(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per job and continuous ownership period [`valid_from`, `valid_to`).

    `valid_from` is null for a period that predates all changes, and `valid_to` is null for a current period.
    """
    initial_owners = jobs.groupBy("id").agg(F.min("company_id").alias("company_id"))
    owner_updates = changes.groupBy("id", col("changed_at").alias("valid_from")).agg(
        max_by(owner_after_change(), "change_id").alias("company_id")
    )
    owners = owner_updates.unionByName(initial_owners, allowMissingColumns=True).dropna(
        subset="id"
    )
    job_sequences = Sequences.in_time(["id"], "valid_from")
    transitions = job_sequences.with_previous(owners, "company_id").filter(
        ~col("company_id").eqNullSafe(col("previous.company_id"))
    )
    periods = job_sequences.with_next(
        transitions.drop("previous"), "valid_from"
    ).dropna(subset="company_id")
    return periods.select(
        "id", "valid_from", col("next.valid_from").alias("valid_to"), "company_id"
    )
