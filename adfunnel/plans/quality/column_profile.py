"""Profile every string and double column of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnan,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField


def _cell_struct(field: StructField) -> Column:
    is_string = field.dataType == StringType()
    return struct(
        lit(field.name).alias("column_name"),
        (col(field.name) if is_string else lit(None).cast("string")).alias("text"),
        (lit(None).cast("double") if is_string else col(field.name)).alias("number"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null and NaN/blank counts, and the exact distinct count and extremes of its other values.

    Pre-aggregating by column and value distributes each column across all tasks and combines frequent values
    map-side before the shuffle.
    """
    fields = [
        field for field in df.schema if field.dataType in (StringType(), DoubleType())
    ]
    counts = (
        df.select(inline(array(*map(_cell_struct, fields))))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit([field.name for field in fields])).alias("column_name"),
        lit(0).alias("count"),
    )
    is_null = col("text").isNull() & col("number").isNull()
    is_nan_or_blank = isnan("number") | trim("text").eqNullSafe("")
    is_valid = ~is_null & ~is_nan_or_blank
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            F.sum(when(is_nan_or_blank, col("count")).otherwise(0)).alias("void_count"),
            count_if(is_valid).alias("distinct_count"),
            F.min(when(is_valid, col("number"))).alias("min_value"),
            F.max(when(is_valid, col("number"))).alias("max_value"),
            F.max(when(is_valid, length("text"))).alias("max_length"),
        )
    )
