"""Bid quantiles and heavy-hitter placements, each computed in a single pass with bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
)

from adfunnel.operators.events import priced_clicks, topic_events
from adfunnel.schemas import CLICK

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# A frequent-items sketch of this size has a count error of at most 0.022% of total clicks.
_MAX_TRACKED_PLACEMENTS = 10_000
_MERGE_GROUPS = 256


def bid_quantiles(tracking: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate median, p90 and p99 of click bids per publisher."""
    quantiles = percentile_approx("bid", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        priced_clicks(tracking)
        .groupBy("publisher_id")
        .agg(
            count("*").alias("priced_clicks"),
            F.min("bid").alias("min_bid"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
            F.max("bid").alias("max_bid"),
        )
    )


def heavy_hitter_placements(
    messages: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the (job, publisher) pairs estimated to account for at least `min_share` of the topic's clicks.

    Each task builds one sketch, so the long tail of placements is never shuffled. Sketches are merged in two
    stages, so no single task receives a sketch from every other task.
    """
    placements = topic_events(messages, [CLICK]).select(
        concat_ws(" ", "job_id", "publisher_id").alias("placement"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    sketch_size = lit(_MAX_TRACKED_PLACEMENTS)
    merged = (
        placements.groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("placement"), sketch_size
            ).alias("sketch"),
            count("*").alias("clicks"),
        )
        # Group by a constant so empty input yields no rows; a global sketch merge would fail on it.
        .groupBy(lit(True))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
                "sketch"
            ),
            F.sum("clicks").alias("total_clicks"),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), sketch_size)
    ids = split("item", " ").cast("array<double>")
    return (
        merged.select(inline(top_k), "total_clicks")
        .filter(col("count") >= min_share * col("total_clicks"))
        .select(
            ids[0].alias("job_id"),
            ids[1].alias("publisher_id"),
            col("count").alias("clicks"),
            "total_clicks",
        )
    )
