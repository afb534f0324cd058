"""Visitor behaviour queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.plans.visitors import (
    attribution,
    identity,
    invalid_clicks,
    job_affinity,
    journeys,
    sessions,
)
from adfunnel.sources.tables import read_table


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's sessions, with landing page, clicks and applications."""
    return sessions.sessionize(read_table(spark, data_dir, "tracking"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors in each weekly cohort who return in later weeks."""
    return sessions.weekly_retention(read_table(spark, data_dir, "tracking"))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group browsers by shared accounts, so that one person on several devices counts once."""
    return identity.identity_groups(read_table(spark, data_dir, "tracking"))


def ordered_application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per job who clicked, then applied, then qualified."""
    return journeys.ordered_funnel(read_table(spark, data_dir, "tracking"))


def applicant_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified, unqualified and pending applicants per job, and those with conflicting outcomes."""
    return journeys.outcomes_by_job(read_table(spark, data_dir, "tracking"))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search volume and the number of searches that led to an application, per search term."""
    return journeys.searches_by_term(read_table(spark, data_dir, "tracking"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitor transitions between site sections, including exits."""
    return journeys.section_transitions(read_table(spark, data_dir, "tracking"))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each application to the last ad click before it."""
    return attribution.attribute_last_click(read_table(spark, data_dir, "tracking"))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each application's credit equally among the visitor's clicks in the preceding seven days."""
    return attribution.attribute_linear_credit(read_table(spark, data_dir, "tracking"))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's removal effect: the share of applications that would be lost without it."""
    return attribution.removal_effects(read_table(spark, data_dir, "tracking"))


def repeat_click_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend lost to repeat clicks per publisher and day."""
    return invalid_clicks.repeated_clicks(read_table(spark, data_dir, "tracking"))


def click_flood_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with bot-like click rates and the spend they generated."""
    return invalid_clicks.detect_click_floods(read_table(spark, data_dir, "tracking"))


def related_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job, return the five jobs most often clicked by the same visitor on the same day."""
    return job_affinity.jobs_clicked_together(read_table(spark, data_dir, "tracking"))


def job_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score jobs by PageRank over visitors' ad-to-ad click transitions."""
    return job_affinity.navigation_rank(read_table(spark, data_dir, "tracking"))
