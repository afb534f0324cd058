"""Per-key operations that tolerate data skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order_by` per key. Each task keeps one row per key before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(df.columns)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_k: int
) -> DataFrame:
    """Return the first `top_k` rows per key, ranked as `place`. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_k)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup that was aggregated on the same `join_keys`.

    Spark broadcasts the lookup if it is small at runtime. Otherwise it splits skewed partitions, but only when
    both sides come directly from a shuffle. The rebalance hint on the lookup ensures that they do.
    """
    return df.join(lookup.hint("rebalance"), list(join_keys), how)


def grand_total(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery usable in any expression."""
    return df.select(agg_expr).scalar()
