"""Joins with the job table, which has no primary key: an id may be missing, null or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adfunnel.operators.keyed import join_lookup


def jobs_with_id(jobs: DataFrame) -> DataFrame:
    """Keep jobs with a non-null `id` and add it as the join key `job_id`, cast to double to match events."""
    return jobs.filter(col("id").isNotNull()).withColumn(
        "job_id", col("id").cast("double")
    )


def require_unique_ids(jobs: DataFrame) -> DataFrame:
    """Return `jobs`, or raise `ValueError` on a duplicate id, which would double-count that job's clicks."""
    if (
        duplicate := jobs_with_id(jobs)
        .groupBy("id")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"job {duplicate['id']} has {duplicate['count']} rows in the job table"
        )
    return jobs


def job_attributes(jobs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `job_id` with the minimum non-null value of each of `columns`."""
    return (
        jobs_with_id(jobs)
        .groupBy("job_id")
        .agg(*[F.min(name).alias(name) for name in columns])
    )


def with_listed_companies(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add `company_id` from every matching job row, so duplicate ids fan out the join.

    The job table grows, so there is no broadcast hint: Spark broadcasts it while it is small, and otherwise
    splits the partitions skewed by a hot `job_id`.
    """
    return df.join(jobs_with_id(jobs).select("job_id", "company_id"), "job_id", "left")


def with_company(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the single `company_id` that a job is billed to, or null. Preserves the row count."""
    return join_lookup(df, job_attributes(jobs, "company_id"), ["job_id"])
