"""Approximate distinct visitor counts. Shuffles sketches instead of visitor IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
    when,
    xxhash64,
)

from adfunnel.operators.events import stored_clicks
from adfunnel.operators.sequences import rank_by_size
from adfunnel.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_BITS = 14
# 2^15 theta sketch entries: about 256 KB, with a standard error below 0.003 on the overlap estimate.
_THETA_BITS = 15


def _visitor_hash() -> Column:
    """Hash non-null uids, because the sketch functions ignore empty strings."""
    return when(col("uid").isNotNull(), xxhash64("uid"))


def campaign_reach(tracking: DataFrame) -> DataFrame:
    """Return the exact click count and approximate distinct visitor count per campaign."""
    reach = hll_sketch_estimate(hll_sketch_agg(_visitor_hash(), _HLL_BITS))
    return (
        stored_clicks(tracking)
        .groupBy("campaign_id")
        .agg(count("*").alias("clicks"), reach.alias("reach"))
    )


def daily_audience_sketches(tracking: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of visitors who clicked, per publisher and date, to be stored and merged later."""
    clicks = stored_clicks(tracking.filter(col("uid").isNotNull()))
    by_publisher_date = clicks.groupBy("publisher_id", to_date("ts").alias("dates"))
    return by_publisher_date.agg(
        hll_sketch_agg(_visitor_hash(), _HLL_BITS).alias("sketch")
    )


def rolling_audiences(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct visitors from the output of `daily_audience_sketches`."""
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("publisher_id", date_add("dates", "age").alias("dates"))
        .agg(
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "visitors_1_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors_7_days"),
        )
        .dropna(subset="visitors_1_day")
        .withColumn("visitors_7_days", greatest("visitors_1_day", "visitors_7_days"))
    )


def audience_overlap(tracking: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity (intersection over union) of the audiences of each publisher pair.

    Scans the events once to build one sketch per publisher, and generates each pair once without a cross join.
    """
    clicks = stored_clicks(tracking.filter(col("uid").isNotNull()))
    sketches = materialize(
        clicks.groupBy("publisher_id").agg(
            theta_sketch_agg(_visitor_hash(), _THETA_BITS).alias("sketch"),
            count("*").alias("clicks"),
        )
    )
    ranked = rank_by_size(sketches, "publisher_id", "clicks", "number")
    right = ranked.select(
        col("number").alias("partner"), struct("publisher_id", "sketch").alias("other")
    )
    pairs = (
        ranked.filter(col("number") > 1)
        .withColumn("partner", explode(sequence(lit(1), col("number") - 1)))
        .join(right, "partner")
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "other.sketch")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "other.sketch", _THETA_BITS + 2)
    )
    id_columns = ("publisher_id", "other.publisher_id")
    return pairs.select(
        least(*id_columns).alias("publisher_a"),
        greatest(*id_columns).alias("publisher_b"),
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )
