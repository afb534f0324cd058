"""Test data builders. All rows, visitors and malformed messages are synthetic."""

import itertools
import json
import math
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adfunnel.schemas import EXPORT_CELLS, TRACKING
from adfunnel.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2024, 3, 25)
DAY, WEEK = 86_400, 604_800
EXPORT_HEADER = ",".join(EXPORT_CELLS.names)

_serial_numbers = itertools.count()


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def key_from_ticks(ticks: int, node: int = 0) -> str:
    hex_ticks = f"{ticks:015x}"
    return f"{hex_ticks[7:]}-{hex_ticks[3:7]}-1{hex_ticks[:3]}-8000-{node:012x}"


def key_at(seconds: float) -> str:
    """Generate a unique time-based UUID for the timestamp `at(seconds)`."""
    ticks = (at(seconds) - datetime(1582, 10, 15)) // timedelta(microseconds=1) * 10
    return key_from_ticks(ticks, next(_serial_numbers))


def event(seconds: float, event_type: str | None = "click", **columns) -> dict:
    """Build a tracking row, by default a click on job 1 with a bid of 1."""
    return {
        "create_time": key_at(seconds),
        "custom_track": event_type,
        "job_id": 1.0,
        "bid": 1.0,
        **columns,
    }


def message(seconds: float, event_type: str | None = "click", **fields) -> dict:
    """Build a topic row with no arrival delay, by default a click on job 1 with a bid of 1."""
    payload = {
        "ts": at(seconds).isoformat(" ", "seconds"),
        "custom_track": event_type,
        "job_id": 1.0,
        "bid": 1.0,
    }
    return envelope(json.dumps(payload | fields).encode(), seconds)


def envelope(value: bytes | None, seconds: float = 0) -> dict:
    return {
        "msg_partition": 0,
        "msg_offset": next(_serial_numbers),
        "appended_at": at(seconds),
        "msg_value": value,
    }


def csv_cell(value, escaped_quote: str = '\\"') -> str:
    if value is None:
        return ""
    text = "NaN" if isinstance(value, float) and math.isnan(value) else str(value)
    needs_quotes = text == "" or any(char in text for char in ',"\n')
    return '"' + text.replace('"', escaped_quote) + '"' if needs_quotes else text


def export_line(row: dict, number: int | str = 0) -> str:
    return ",".join(map(csv_cell, [number, *map(row.get, TRACKING.names)]))


def make_export_lines(lines: Iterable[str], day: int = 2, part: int = 0) -> list[dict]:
    """Build the tracking_csv rows for one file with a header, loaded on the given day of April 2024."""
    file_metadata = {
        "load_date": date(2024, 4, day),
        "file_name": f"tracking-2024-04-{day:02}-{part}.csv",
    }
    return [
        {
            "line_id": next(_serial_numbers),
            "line_no": line_no,
            "line_text": line,
            **file_metadata,
        }
        for line_no, line in enumerate([EXPORT_HEADER, *lines])
    ]


def write_export(path: Path, lines: Iterable[str]) -> None:
    """Write a CSV export file with a header to disk."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [EXPORT_HEADER, *lines]), encoding="utf-8"
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(TABLE_SCHEMAS[name], timestamp_utc=False)
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table `name`. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
            write_statistics=False,
        )
    return str(data_dir)


def deliver(source_dir: Path, name: str, rows: list[dict]) -> None:
    """Add a Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), source_dir / f"{next(_serial_numbers)}.parquet"
    )


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: list[str | None]
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a row that raises an error when evaluated, simulating a task failure."""
    error = raise_error(concat(lit("planned failure "), col("id").cast("string")))
    return df.union(
        df.sparkSession.range(1).select(
            [error.cast(field.dataType) for field in df.schema]
        )
    )
