"""Data quality checks to run on an export before it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from adfunnel.functions.event_time import is_time_uuid
from adfunnel.functions.structs import digest, expand_struct_once
from adfunnel.schemas import EXPORT_CELLS, EXPORT_LINES, TRACKING
from adfunnel.scratch import materialize
from adfunnel.sources.exports import (
    LINE_ORDER,
    cell_count,
    parse_cells,
    data_lines,
    lines_with_valid_key,
    parse_lines,
)
from adfunnel.sources.raw_table import event_date, filter_by_event_dates
from adfunnel.sources.versioned_table import distinct_dates

_STRING_CELLS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in EXPORT_CELLS.names]
)
_NUMERIC_COLUMNS = [
    field.name for field in EXPORT_CELLS if field.dataType != StringType()
]


def _has_invalid_number() -> Column:
    return greatest(
        *[
            col("text")[name].isNotNull() & col("typed")[name].isNull()
            for name in _NUMERIC_COLUMNS
        ]
    )


def find_line_errors(lines: DataFrame) -> DataFrame:
    """Return one row per export line and failed check (`fault`); `rejected` flags lines an import would reject."""
    parsed = struct(
        parse_cells().alias("typed"),
        parse_cells(_STRING_CELLS_SCHEMA).alias("text"),
        cell_count().alias("width"),
    )
    key = col("text.create_time")
    checks = {
        "missing_key": key.isNull(),
        "bad_key": key.isNotNull() & ~is_time_uuid(key),
        "too_few_cells": col("width") < len(EXPORT_CELLS),
        "too_many_cells": col("width") > len(EXPORT_CELLS),
        "bad_number": _has_invalid_number(),
    }
    errors = array(
        *[when(condition, error_code) for error_code, condition in checks.items()]
    )
    return (
        data_lines(lines)
        .select("*", expand_struct_once(parsed))
        .select(
            *EXPORT_LINES.names,
            explode(errors).alias("fault"),
            (~is_time_uuid(key)).alias("rejected")
        )
        .dropna(subset="fault")
    )


def key_conflicts(lines: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return keys that are duplicated in the export or already stored, with the `effect` of upserting each.

    Rows are compared by content hash. Only stored rows on the export's event dates are hashed.
    """
    content_hash = digest(TRACKING.fields[1:])
    variants = (
        parse_lines(lines_with_valid_key(lines))
        .groupBy("create_time", content_hash.alias("content"))
        .agg(count("*").alias("lines"), F.max(struct(*LINE_ORDER)).alias("last_line"))
    )
    export_keys = variants.groupBy("create_time").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("variants"),
        F.max("last_line")["line_id"].alias("winning_line_id"),
        max_by("content", "last_line").alias("loaded"),
    )
    export_keys = materialize(export_keys)
    existing_rows = filter_by_event_dates(
        tracking, distinct_dates(export_keys, event_date())
    )
    stored_hash = col("stored")
    effect = (
        when(stored_hash.isNull(), "insert")
        .when(stored_hash == col("loaded"), "none")
        .otherwise("update")
    )
    return (
        export_keys.join(
            existing_rows.select("create_time", content_hash.alias("stored")),
            "create_time",
            "left",
        )
        .filter((col("line_count") > 1) | stored_hash.isNotNull())
        .select(
            "create_time",
            "line_count",
            "variants",
            "winning_line_id",
            effect.alias("effect"),
        )
    )
