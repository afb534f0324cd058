"""Referential integrity checks between events and the job table, with their billing impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from adfunnel.functions.measures import click_spend
from adfunnel.functions.web import detail_number
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.job_lookup import job_attributes, jobs_with_id, with_company
from adfunnel.schemas import FUNNEL_TRACKS


def find_duplicate_jobs(jobs: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return duplicate job ids, with the clicks and spend that the report overcounts due to join fan-out."""
    duplicates = (
        jobs_with_id(jobs)
        .groupBy("id", "job_id")
        .agg(
            count("*").alias("job_rows"),
            count_distinct("company_id").alias("companies"),
        )
        .filter(col("job_rows") > 1)
    )
    traffic = (
        stored_clicks(tracking)
        .groupBy("job_id")
        .agg(count("*").alias("clicks"), click_spend())
    )
    extra_rows = col("job_rows") - 1
    return duplicates.join(traffic, "job_id", "left").select(
        "id",
        "job_rows",
        "companies",
        (extra_rows * zeroifnull("clicks")).alias("extra_clicks"),
        (extra_rows * zeroifnull("spend")).alias("extra_spend"),
    )


def unbillable_jobs(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return jobs that have traffic but no row in the job table ('not_listed') or no company ('no_company')."""
    traffic = (
        stored_events(tracking)
        .groupBy("job_id")
        .agg(
            count("*").alias("event_count"),
            click_spend(),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    listed_jobs = job_attributes(jobs, "company_id").withColumn("listed", lit(True))
    reason = when(col("listed"), "no_company").otherwise("not_listed")
    return (
        traffic.join(listed_jobs, "job_id", "left")
        .filter(col("company_id").isNull())
        .select(
            "job_id",
            reason.alias("reason"),
            "event_count",
            "spend",
            "first_ts",
            "last_ts",
        )
    )


def recover_missing_jobs(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return funnel events with a null `job_id`, recovering the job and company from event details if possible."""
    missing = tracking.filter(
        col("job_id").isNull() & col("custom_track").isin(*FUNNEL_TRACKS)
    )
    parsed = missing.select(
        "create_time",
        "custom_track",
        detail_number(col("ed"), "jobId").alias("recovered_job_id"),
    )
    return with_company(
        parsed.withColumn("job_id", col("recovered_job_id").cast("double")), jobs
    ).drop("job_id")
