"""Entry points that run the performance reports on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adfunnel.plans.performance import (
    advertisers,
    billing,
    campaigns,
    channels,
    publishers,
)
from adfunnel.sources.tables import read_table, read_tables
from adfunnel.sources.warehouse import Warehouse


def company_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily funnel metrics, spend and rates per advertiser."""
    return advertisers.daily_funnel_by_company(
        *read_tables(spark, data_dir, "tracking", "jobs")
    )


def top_jobs_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top three jobs by qualified applications."""
    return advertisers.top_jobs_by_company(
        *read_tables(spark, data_dir, "tracking", "jobs")
    )


def company_spend_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend attributed to the company that owned each job at click time."""
    return advertisers.spend_by_owner(
        *read_tables(spark, data_dir, "tracking", "jobs", "job_changes")
    )


def deleted_job_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clicks that publishers charged for after a job was deleted."""
    return advertisers.clicks_after_deletion(
        *read_tables(spark, data_dir, "tracking", "job_changes")
    )


def company_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the click ledger, and return each company's weekly statement with its credits."""
    ledger, statements = Warehouse.scratch(spark).billing_tables()
    billing.close_billing(
        *read_tables(spark, data_dir, "tracking", "jobs", "job_changes"),
        ledger,
        statements
    )
    return statements.read()


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funnel metrics by campaign, ad group and job, including a grand total."""
    return campaigns.hierarchy_totals(read_table(spark, data_dir, "tracking"))


def campaign_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, trailing and cumulative spend per campaign."""
    return campaigns.spend_trend(read_table(spark, data_dir, "tracking"))


def bid_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constant-bid periods for each job and publisher."""
    return campaigns.constant_bid_periods(read_table(spark, data_dir, "tracking"))


def publisher_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's cost per click, application and qualified application."""
    return publishers.publisher_costs(read_table(spark, data_dir, "tracking"))


def publisher_click_spikes(
    spark: SparkSession, data_dir: str, first_date: date = date(2024, 3, 11)
) -> DataFrame:
    """Detect hourly click spikes per publisher, using the preceding week as the baseline."""
    return publishers.click_spikes(read_table(spark, data_dir, "tracking"), first_date)


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics by the visitor's local weekday and hour."""
    return channels.funnel_by_local_hour(read_table(spark, data_dir, "tracking"))


def utm_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics by UTM source, medium and campaign."""
    return channels.funnel_by_tags(read_table(spark, data_dir, "tracking"))


def device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics by device and browser, to find where paid clicks fail to convert."""
    return channels.funnel_by_device(read_table(spark, data_dir, "tracking"))


def ad_position_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click spend and conversion rate by ad position in the result list."""
    return channels.performance_by_position(read_table(spark, data_dir, "tracking"))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, clicks and conversions by referrer host."""
    return channels.traffic_by_referrer(read_table(spark, data_dir, "tracking"))
