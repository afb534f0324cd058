"""Weekly billing close: build a ledger with one row per click and derive company statements from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    when,
)

from adfunnel.operators.events import stored_clicks
from adfunnel.operators.job_lookup import job_attributes, jobs_with_id
from adfunnel.operators.keyed import join_lookup
from adfunnel.operators.sequences import Sequences, join_as_of
from adfunnel.plans.visitors.invalid_clicks import flag_repeat_clicks
from adfunnel.scratch import materialize_as_table
from adfunnel.sources.versioned_table import VersionedTable

BILLED = "billed"
DELETED = "deleted"
REPEAT = "repeat"


def close_billing(
    tracking: DataFrame,
    jobs: DataFrame,
    changes: DataFrame,
    ledger: VersionedTable,
    statements: VersionedTable,
) -> None:
    """Overwrite the ledger and validate the stored result before overwriting the statements. Idempotent."""
    clicks = materialize_as_table(
        stored_clicks(tracking).select("create_time", "ts", "uid", "job_id", "bid")
    )
    ledger.replace(build_ledger(clicks, jobs, changes))
    validate_ledger(ledger.read(), clicks)
    statements.replace(weekly_statements(ledger.read()))


def build_ledger(clicks: DataFrame, jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Assign each click its company as of click time and a `treatment`. A repeat on a deleted job is credited once.

    Job state is looked up once per job and second with clicks, which avoids sorting a burst of clicks on a hot key.
    """
    lookup_keys = materialize_as_table(clicks.select("job_id", "ts").distinct())
    states = join_as_of(lookup_keys, _job_states(jobs, changes), ["job_id"])
    enriched = join_lookup(flag_repeat_clicks(clicks), states, ["job_id", "ts"])
    treatment = (
        when(col("latest.deleted"), DELETED)
        .when(col("is_repeat"), REPEAT)
        .otherwise(BILLED)
    )
    week_start = trunc(to_date("ts"), "week").alias("week_start")
    return enriched.select(
        "create_time",
        "job_id",
        "latest.company_id",
        "bid",
        treatment.alias("treatment"),
        week_start,
    )


def validate_ledger(ledger: DataFrame, clicks: DataFrame) -> None:
    """Raise ValueError if a click has missing or duplicate ledger rows, or a ledger row has no matching click."""
    entries = [
        df.select("create_time", lit(sign).alias("sign"))
        for df, sign in ((ledger, 1), (clicks, -1))
    ]
    count_diffs = (
        entries[0]
        .union(entries[1])
        .groupBy("create_time")
        .agg(F.sum("sign").alias("surplus"))
    )
    if mismatch := count_diffs.filter(col("surplus") != 0).first():
        raise ValueError(
            f"the ledger is off by {mismatch.surplus:+} lines for click {mismatch.create_time}"
        )


def weekly_statements(ledger: DataFrame) -> DataFrame:
    """Return gross spend, deleted-job and repeat-click credits, and the amount due per company and week."""

    def sum_bids(treatment: str) -> Column:
        return F.sum(when(col("treatment") == treatment, col("bid")).otherwise(0.0))

    return ledger.groupBy("company_id", "week_start").agg(
        count("*").alias("clicks"),
        F.sum("bid").alias("gross_spend"),
        sum_bids(DELETED).alias("deleted_credit"),
        sum_bids(REPEAT).alias("repeat_credit"),
        count_if(col("treatment") == BILLED).alias("billed_clicks"),
        sum_bids(BILLED).alias("amount_due"),
    )


def _job_states(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each job's `company_id` and `deleted` flag effective from each `ts`. Deleted jobs keep their company."""
    is_delete = col("op") == "delete"
    by_job_ts = jobs_with_id(changes).groupBy("job_id", col("changed_at").alias("ts"))
    state_updates = by_job_ts.agg(
        max_by(is_delete, "change_id").alias("deleted"),
        F.max(when(~is_delete, struct("changed_at", "change_id", "company_id"))).alias(
            "owner"
        ),
    )
    initial_owners = job_attributes(jobs, "company_id").select(
        "job_id", struct("company_id").alias("owner")
    )
    states = state_updates.unionByName(initial_owners, allowMissingColumns=True)
    forward_filled = Sequences.in_time(["job_id"]).with_running(
        states, F.max, owner="owner"
    )
    return materialize_as_table(
        forward_filled.select("job_id", "ts", "owner.company_id", "deleted")
    )
