"""Read and parse the tracker's CSV exports.

Exports are represented as numbered lines (`EXPORT_LINES`), whether they come from files or from a landing table,
so that invalid lines can be quarantined with their raw text and source location. Fields are parsed by position.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_date,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from adfunnel.functions.event_time import is_time_uuid
from adfunnel.functions.structs import expand_struct_once
from adfunnel.operators.keyed import latest_per_key
from adfunnel.schemas import EXPORT_CELLS, EXPORT_LINES
from adfunnel.scratch import materialize, materialize_as_table

# Sort order for deduplication: the last line per key is kept.
LINE_ORDER = ("load_date", "line_id")

_QUOTED_CELL = r'(?<![^,])"(?:[^"\\]++|\\[\s\S])*+"'


def read_export_files(
    spark: SparkSession, path: str, names: str = "*", indexed: bool = False
) -> DataFrame:
    """Recursively read the files at `path` whose names match the glob `names`, and apply `number_lines`."""
    return number_lines(
        _with_file_metadata(
            spark.read.text(path, pathGlobFilter=names, recursiveFileLookup=True)
        ),
        indexed,
    )


def stream_export_files(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """Stream lines from files under `path` that match the glob `names`. Pass each micro-batch to `number_lines`."""
    return _with_file_metadata(
        spark.readStream.text(path, pathGlobFilter=names, recursiveFileLookup=True)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_fields = ("file_path", "file_block_start", "file_modification_time")
    return text_df.select(
        col("value").alias("line_text"),
        *[f"_metadata.{name}" for name in metadata_fields],
    )


def number_lines(text_df: DataFrame, indexed: bool = False) -> DataFrame:
    """Assign per-file line numbers to freshly read text, even when a large file is read in parallel blocks.

    `line_id` is a struct that sorts by file path, then line number. If `indexed` is true, the first CSV field is a
    row index that spans all files in a load and becomes the leading sort key.
    """
    block_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        text_df.withColumn("position", monotonically_increasing_id())
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("size")
    blocks_df = (
        lines_df.groupBy(*block_keys, "file_modification_time")
        .agg(F.min("position").alias("first"), count("*").alias("size"))
        .select(
            *block_keys,
            (line_offset - col("first")).alias("shift"),
            _load_date(),
            _file_name(),
        )
    )
    numbered_df = lines_df.join(materialize_as_table(blocks_df), block_keys).withColumn(
        "line_no", col("position") + col("shift")
    )
    index_columns = (
        [substring_index("line_text", ",", 1).try_cast("long").alias("index")]
        if indexed
        else []
    )
    return numbered_df.withColumn(
        "line_id", struct(*index_columns, "file_path", "line_no")
    ).select(EXPORT_LINES.names)


def _load_date() -> Column:
    """Return the `load_date=yyyy-MM-dd` partition value, else the last date in the path, else the modification date."""
    path_dates = [
        regexp_extract("file_path", rf".*{prefix}(\d{{4}}-\d\d-\d\d)", 1)
        for prefix in ("/load_date=", "")
    ]
    modified_date = to_date("file_modification_time")
    return coalesce(
        *[date_str.try_cast("date") for date_str in path_dates], modified_date
    ).alias("load_date")


def _file_name() -> Column:
    """Return the decoded file name. Spark paths are percent-encoded URIs in which a plus sign is literal."""
    return url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out file headers and empty lines."""
    return lines_df.filter((col("line_no") != 0) & (col("line_text") != ""))


def parse_cells(schema: StructType = EXPORT_CELLS) -> Column:
    """Parse a CSV line into a struct. Empty, missing and malformed fields become null; extra fields are ignored."""
    return from_csv("line_text", schema.simpleString())


def cell_count() -> Column:
    """Count the CSV fields in a line."""
    return regexp_count(regexp_replace("line_text", _QUOTED_CELL, ""), lit(",")) + 1


def _line_key() -> Column:
    """Extract `create_time` from a line, using the CSV parser only if the first two fields contain a quote."""
    leading_fields = substring_index("line_text", ",", 2)
    raw_key = substring_index(leading_fields, ",", -1)
    return when(leading_fields.contains('"'), parse_cells()["create_time"]).when(
        leading_fields.contains(","), raw_key
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that cannot be stored because their key is missing or invalid."""
    return data_lines(lines_df).filter(~is_time_uuid(_line_key()))


def lines_with_valid_key(lines_df: DataFrame) -> DataFrame:
    """Return the data lines with a valid key, adding the lowercased key as `create_time`."""
    return (
        data_lines(lines_df)
        .filter(is_time_uuid(_line_key()))
        .withColumn("create_time", lower(_line_key()))
    )


def parse_lines(valid_df: DataFrame) -> DataFrame:
    """Parse the output of `lines_with_valid_key`, replacing `line_text` with the other 28 tracking columns."""
    return valid_df.select(
        "*",
        expand_struct_once(parse_cells()).alias(
            "_index", "_key", *EXPORT_CELLS.names[2:]
        ),
    ).drop("line_text", "_index", "_key")


def parse_latest_rows(lines_df: DataFrame) -> DataFrame:
    """Parse the latest line for each valid key. Deduplication runs first, so superseded lines are not parsed."""
    return parse_lines(
        latest_per_key(lines_with_valid_key(lines_df), ["create_time"], LINE_ORDER)
    )
