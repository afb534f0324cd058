"""Entry points that train and apply the models on a directory of tables. Training uses data before `cutoff`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adfunnel.models import (
    bidding,
    click_fraud,
    forecast,
    propensity,
    recommendations,
    segments,
)
from adfunnel.operators.events import stored_clicks
from adfunnel.scratch import materialize, new_scratch_path
from adfunnel.sources.tables import read_table, read_tables
from adfunnel.sources.versioned_table import VersionedTable

DEFAULT_CUTOFF = date(2024, 3, 25)


def conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save the click-to-application model, then score the clicks on or after `cutoff`."""
    examples = materialize(
        propensity.click_examples(*read_tables(spark, data_dir, "tracking", "jobs"))
    )
    model_path = new_scratch_path(spark, "conversion-model")
    propensity.train_conversion_model(examples, cutoff, model_path)
    return propensity.score_since(examples, cutoff, model_path)


def qualification_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save the application qualification model, then score the outcomes on or after `cutoff`."""
    examples = materialize(
        propensity.verdict_examples(*read_tables(spark, data_dir, "tracking", "jobs"))
    )
    model_path = new_scratch_path(spark, "qualification-model")
    propensity.train_qualification_model(examples, cutoff, model_path)
    return propensity.score_since(examples, cutoff, model_path)


def job_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Write and return the top five job recommendations for each visitor."""
    clicks = stored_clicks(read_table(spark, data_dir, "tracking")).filter(
        col("ts") < cutoff
    )
    table = VersionedTable(spark, new_scratch_path(spark, "recommendations"))
    table.replace(recommendations.recommend_jobs(clicks))
    return table.read()


def publisher_click_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly clicks per publisher for the week following `cutoff`."""
    return forecast.forecast_week(read_table(spark, data_dir, "tracking"), cutoff)


def job_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into five segments by traffic, cost and conversion metrics."""
    return segments.segment_jobs(read_table(spark, data_dir, "tracking"))


def bid_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how daily clicks vary with the bid for each job category."""
    return bidding.fit_click_response(*read_tables(spark, data_dir, "tracking", "jobs"))


def bid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend bids per campaign and publisher to increase qualified applications for the same spend."""
    return bidding.recommend_bids(*read_tables(spark, data_dir, "tracking", "jobs"))


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud scores and reasons for paid clicks, per visitor and publisher."""
    return click_fraud.fraud_scores(read_table(spark, data_dir, "tracking"))
