"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.sources.tables import TABLE_SCHEMAS, table_path
from adfunnel.sql_specs import load_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(statement).to_arrow_table()


def sql_records(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL files and return its rows as input for a brute-force calculation."""
    return run_sql(load_sql(name), data_dir).to_pylist()


def _normalize_nan(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> list[str]:
    formatters = {float: lambda value: f"{value + 0.0:.7g}", datetime: str}
    return [formatters.get(type(value), repr)(value) for value in row]


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with naive UTC timestamps and NaN as the string 'NaN'."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*[map(_normalize_nan, column.to_pylist()) for column in table.columns]),
        key=_sort_key,
    )


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"{_normalized_schema(actual)} != {_normalized_schema(expected)}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
