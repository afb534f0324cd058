"""Advertiser funnel reports. Events are pre-aggregated per job before joining to the job table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    to_date,
    try_divide,
    unix_seconds,
    when,
)

from adfunnel.functions.measures import TOTAL_COLUMNS, funnel_totals, sum_columns
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.job_lookup import job_attributes, jobs_with_id, with_company
from adfunnel.operators.keyed import join_lookup, top_per_key
from adfunnel.operators.sequences import join_as_of
from adfunnel.plans.ingest.job_table import change_history, owner_after_change
from adfunnel.scratch import materialize_as_table


def daily_funnel_by_company(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return daily funnel metrics, spend and rates per company. Jobs without a company are grouped under null."""
    job_totals = (
        stored_events(tracking)
        .groupBy("job_id", to_date("ts").alias("dates"))
        .agg(*funnel_totals())
    )
    return (
        with_company(job_totals, jobs)
        .groupBy("company_id", "dates")
        .agg(count("*").alias("active_jobs"), *sum_columns(*TOTAL_COLUMNS))
        .withColumn("conversion_rate", try_divide("conversions", "clicks"))
        .withColumn(
            "qualified_rate",
            try_divide("qualified", col("qualified") + col("unqualified")),
        )
    )


def top_jobs_by_company(
    tracking: DataFrame, jobs: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each company's `top_n` jobs, ranked by qualified applications, then applications, then clicks."""
    totals = with_company(
        stored_events(tracking).groupBy("job_id").agg(*funnel_totals()), jobs
    )
    order_by = [desc("qualified"), desc("conversions"), desc("clicks"), "job_id"]
    top_jobs = top_per_key(
        totals.dropna(subset="company_id"), ["company_id"], order_by, top_n
    )
    return top_jobs.select("company_id", "place", "job_id", *TOTAL_COLUMNS)


def spend_by_owner(
    tracking: DataFrame, jobs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return daily clicks and spend per company, attributing each click to the job's owner as of click time."""
    owner_updates = change_history(changes, "company_id", owner_after_change())
    owners = owner_updates.unionByName(
        job_attributes(jobs, "company_id"), allowMissingColumns=True
    )
    attributed = join_as_of(
        _click_totals(stored_clicks(tracking), changes), owners, ["job_id"]
    )
    by_company_date = attributed.groupBy(
        col("latest.company_id").alias("company_id"), to_date("ts").alias("dates")
    )
    return by_company_date.agg(*sum_columns("clicks", "spend"))


def clicks_after_deletion(tracking: DataFrame, changes: DataFrame) -> DataFrame:
    """Return clicks and spend on deleted jobs per job and publisher, with the maximum delay since deletion.

    These clicks come from ads that the publisher failed to take down and are grounds for a refund.
    """
    op_history = change_history(changes, "op", col("op"))
    ever_deleted_jobs = (
        op_history.filter(col("op") == "delete").select("job_id").distinct()
    )
    clicks = join_lookup(
        stored_clicks(tracking), ever_deleted_jobs, ["job_id"], "left_semi"
    )
    delay_seconds = unix_seconds("ts") - unix_seconds("latest.ts")
    return (
        join_as_of(
            _click_totals(clicks, changes, "publisher_id"), op_history, ["job_id"]
        )
        .filter(col("latest.op") == "delete")
        .groupBy("job_id", "publisher_id")
        .agg(
            *sum_columns("clicks", "spend"),
            F.max(delay_seconds).alias("max_seconds_since_deletion")
        )
    )


def _click_totals(clicks: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `clicks`, `spend` and the latest `ts` per job, `keys` and day, or per second on days the job changed.

    No group spans a job change, so the totals can replace individual clicks in an as-of join. Clicks are scanned once.
    """
    changed = jobs_with_id(changes).select(
        "job_id", to_date("changed_at").alias("dates"), lit(True).alias("edited")
    )
    flagged = join_lookup(
        clicks.withColumn("dates", to_date("ts")),
        changed.distinct(),
        ["job_id", "dates"],
    )
    by_period = flagged.groupBy(
        "job_id", *keys, "dates", when(col("edited"), col("ts")).alias("second")
    )
    totals = by_period.agg(
        count("*").alias("clicks"), F.sum("bid").alias("spend"), F.max("ts").alias("ts")
    )
    return materialize_as_table(totals.drop("dates", "second"))
