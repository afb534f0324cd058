"""Tests for reading and parsing CSV export files. All lines, including malformed ones, are synthetic."""

import gzip
import os
from datetime import date

import pytest

from adfunnel.plans.quality.export_checks import find_line_errors
from adfunnel.sources.exports import (
    read_export_files,
    rejected_lines,
    parse_latest_rows,
)
from tests.comparison import sorted_rows
from tests.made_up import (
    EXPORT_HEADER,
    at,
    event,
    make_export_lines,
    export_line,
    make_df,
    key_at,
    write_export,
)


def test_line_numbers_are_preserved_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = [export_line(event(second)) if second % 9 else "" for second in range(200)]
    write_export(tmp_path / "tracking.csv", lines)
    lines_df = read_export_files(spark, str(tmp_path)).orderBy("line_no")
    assert [(row.line_no, row.line_text) for row in lines_df.collect()] == list(
        enumerate([EXPORT_HEADER, *lines])
    )


def test_load_date_comes_from_path_with_mtime_fallback(spark, tmp_path):
    write_export(tmp_path / "2024-04-01" / "a.csv", [])
    write_export(tmp_path / "2024-04-01" / "b-2024-04-02.csv", [])
    write_export(tmp_path / "load_date=2024-04-03" / "c-2024-04-02.csv", [])
    write_export(tmp_path / "d 1+1%.csv", [])
    os.utime(tmp_path / "d 1+1%.csv", (0, at(0).timestamp()))
    assert sorted_rows(
        read_export_files(spark, str(tmp_path)).select("file_name", "load_date")
    ) == [
        ("a.csv", date(2024, 4, 1)),
        ("b-2024-04-02.csv", date(2024, 4, 2)),
        ("c-2024-04-02.csv", date(2024, 4, 3)),
        ("d 1+1%.csv", at(0).date()),
    ]


def test_deduplication_keeps_entire_last_row_of_latest_load(spark, tmp_path):
    row = event(0, uid="first")
    uppercase_key_row = row | {
        "create_time": row["create_time"].upper(),
        "uid": None,
        "bid": 3.0,
    }
    write_export(tmp_path / "z-2024-04-01.csv", [export_line(row)])
    newer_csv = "\r\n".join(
        [EXPORT_HEADER, export_line(row | {"bid": 2.0}), export_line(uppercase_key_row)]
    )
    (tmp_path / "a-2024-04-02.csv.gz").write_bytes(gzip.compress(newer_csv.encode()))
    latest_df = parse_latest_rows(read_export_files(spark, str(tmp_path)))
    assert sorted_rows(latest_df.select("create_time", "uid", "bid")) == [
        (row["create_time"], None, 3.0)
    ]


def test_reads_all_files_unless_glob_filter_is_given(spark, tmp_path):
    file_names = ["a.CSV", "b.txt", "c", "d.csv"]
    for file_name in file_names:
        write_export(tmp_path / file_name, [export_line(event(0))])
    for options, expected in (({}, file_names), ({"names": "*.csv"}, ["d.csv"])):
        df = parse_latest_rows(read_export_files(spark, str(tmp_path), **options))
        assert sorted(row.file_name for row in df.collect()) == expected


def test_index_column_can_order_lines_across_files(spark, tmp_path):
    row = event(0)
    write_export(tmp_path / "a-2024-04-02.csv", [export_line(row | {"bid": 10.0}, 10)])
    write_export(tmp_path / "b-2024-04-02.csv", [export_line(row | {"bid": 9.0}, 9)])
    latest_rows = [
        parse_latest_rows(read_export_files(spark, str(tmp_path), indexed=flag)).first()
        for flag in (False, True)
    ]
    assert [latest_row.bid for latest_row in latest_rows] == [9.0, 10.0]


def test_fields_are_parsed_by_position_and_invalid_values_become_null(spark):
    lines = [
        export_line(event(0, bid="n/a", bn=' a "b", c ')) + ",extra",
        f'"1","{key_at(0)}",NaN,""',
        f"2,{key_at(0)}",
        "3,no key,1.0",
        key_at(0),
    ]
    lines_df = make_df(spark, "tracking_csv", make_export_lines(lines))
    parsed = sorted_rows(parse_latest_rows(lines_df).select("bid", "bn"))
    assert parsed == [("NaN", None), (None, ' a "b", c '), (None, None)]
    assert sorted_rows(rejected_lines(lines_df).select("line_no")) == [(4,), (5,)]


def test_reports_all_errors_for_each_line(spark):
    valid_line = export_line(event(0, dt="a, b"))
    lines = [
        valid_line,
        "x,",
        f"{valid_line},",
        export_line(event(0, create_time="no key")),
    ]
    errors_df = find_line_errors(
        make_df(spark, "tracking_csv", make_export_lines(lines))
    )
    assert sorted_rows(errors_df.select("line_no", "fault", "rejected")) == [
        (2, "bad_number", True),
        (2, "missing_key", True),
        (2, "too_few_cells", True),
        (3, "too_many_cells", False),
        (4, "bad_key", True),
    ]
