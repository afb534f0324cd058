"""Tests for the column functions. All keys, URLs and malformed strings are synthetic."""

import math
import uuid
from datetime import datetime
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import unix_seconds

from adfunnel.functions import web
from adfunnel.functions.event_time import format_time, key_time, parse_time
from adfunnel.functions.measures import mean_bid
from adfunnel.functions.structs import digest
from tests.made_up import evaluate, key_at, key_from_ticks, table

EPOCH_TICKS = (datetime(1970, 1, 1) - datetime(1582, 10, 15)).days * 86_400 * 10**7

any_ticks = st.integers(0, 2**60 - 1)
ticks_around_a_second = st.builds(
    lambda second, offset: second * 10**7 + offset,
    st.integers(1, 10**11),
    st.integers(-4, 2),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(any_ticks | ticks_around_a_second, min_size=50))
def test_key_time_matches_standard_library(spark, ticks):
    keys = [key_from_ticks(value) for value in ticks]
    expected = [math.floor((uuid.UUID(key).time - EPOCH_TICKS) / 1e7) for key in keys]
    lower_and_upper_keys = keys + [key.upper() for key in keys]
    assert (
        evaluate(spark, lambda key: unix_seconds(key_time(key)), lower_and_upper_keys)
        == expected * 2
    )


def test_timestamps_before_1970_round_down(spark):
    keys = [key_from_ticks(EPOCH_TICKS - 1), key_from_ticks(EPOCH_TICKS)]
    formatted = evaluate(spark, lambda key: format_time(key_time(key)), keys)
    assert formatted == ["1969-12-31 23:59:59", "1970-01-01 00:00:00"]


def test_key_time_is_null_for_invalid_keys(spark):
    key = key_at(0)
    invalid_keys = [
        None,
        "",
        key[:-1],
        key + "0",
        key + "\n",
        f" {key}",
        key.replace("-", ""),
        "g" + key[1:],
        "٣" + key[1:],
    ]
    invalid_keys.append(key[:14] + "4" + key[15:])
    assert evaluate(spark, key_time, invalid_keys) == [None] * len(invalid_keys)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parse_time,
            {
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2024-03-01T07:00:00+07:00": datetime(2024, 3, 1),
                **dict.fromkeys(
                    [
                        "2023-02-29 00:00:00",
                        "2024-03-01 24:00:00",
                        "10:00:00",
                        "now",
                        "",
                        None,
                    ]
                ),
            },
        ),
        (
            web.clean_tag,
            {
                " Spring SALE ": "spring sale",
                "ÉTÉ\t": "été\t",
                "  ": "(none)",
                None: "(none)",
            },
        ),
        (
            web.device_kind,
            {" TRUE ": "mobile", "false": "desktop", "yes": "unknown", None: "unknown"},
        ),
        (web.browser_family, {" Quill 4.1": "quill", "": "unknown", None: "unknown"}),
        (
            web.referrer_host,
            {
                "HTTPS://WWW.A.example:80/x": "a.example",
                "app://a.example": "(other)",
                "": "(direct)",
                None: "(direct)",
            },
        ),
        (
            web.site_section,
            {
                "https://a.example/jobs/1?x": "/jobs",
                "http://a.example?x=/y": "/",
                "about:blank": "(unknown)",
            },
        ),
        (
            web.search_term,
            {
                "/search?x=1&q=+Caf%C3%A9++c%2B%2B#top": "café c++",
                "/search?q=a%FFb": "a�b",
                **dict.fromkeys(
                    ["/search?q=50%", "/search?q=", "/search?qq=a", "/jobs?q=a", None]
                ),
            },
        ),
        (
            partial(web.detail_number, name="jobId"),
            {
                '{"jobId": 12}': 12,
                '{"jobId": "007"}': 7,
                **dict.fromkeys(
                    ['{"jobId": 1.0}', '{"jobId": 12', '{"x": {"jobId": 1}}', None]
                ),
                ' {"x": -0, "jobId": 0} ': 0,
                **dict.fromkeys(
                    [
                        '{"jobId":-0}',
                        '{"jobId":2}{"a":1}',
                        '{"jobId":2},{"a":1}',
                        '{"jobId":2}]{}',
                    ]
                ),
            },
        ),
    ],
)
def test_string_function_returns_expected_values(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_mean_bid_rounds_half_cent_away_from_zero_despite_float_error(spark):
    totals_df = table(
        spark,
        "spend double, clicks long",
        [(1.005, 1), (-1.005, 1), (0.01 + 0.06, 2), (1.0, 0)],
    )
    assert [
        mean for (mean,) in totals_df.select(mean_bid("spend", "clicks")).collect()
    ] == [1.01, -1.01, 0.04, None]


def test_digests_match_only_for_equal_rows(spark):
    equal_rows = [("x", None, 0.0), ("x", None, -0.0)]
    distinct_rows = [
        ("x", "", 0.0),
        (None, "x", 0.0),
        ("x", None, math.nan),
        ("x", None, None),
    ]
    df = table(spark, "a string, b string, c double", equal_rows + distinct_rows)
    digests = [
        bytes(value) for (value,) in df.select(digest(df.schema.fields)).collect()
    ]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 1 + len(distinct_rows)
