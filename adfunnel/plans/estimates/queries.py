"""Entry points that run the approximate queries on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from adfunnel.plans.estimates import audience, traffic
from adfunnel.sources.tables import read_table
from adfunnel.sources.warehouse import Warehouse


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct visitors per campaign."""
    return audience.campaign_reach(read_table(spark, data_dir, "tracking"))


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily audience sketches per publisher and use them to estimate rolling 7-day distinct visitors."""
    sketch_table = Warehouse.scratch(spark).dated_table("daily_audiences")
    sketch_table.replace(
        audience.daily_audience_sketches(read_table(spark, data_dir, "tracking"))
    )
    return audience.rolling_audiences(sketch_table.read())


def approx_publisher_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of publishers."""
    return audience.audience_overlap(read_table(spark, data_dir, "tracking"))


def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate click bid quantiles per publisher."""
    return traffic.bid_quantiles(read_table(spark, data_dir, "tracking"))


def approx_heavy_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which (job, publisher) pairs have the most clicks in the topic."""
    return traffic.heavy_hitter_placements(
        read_table(spark, data_dir, "topic_messages")
    )
