"""Test each analysis against a small example with hand-computed results. All rows, including malformed ones, are synthetic.

`START` is Monday, 25 March 2024. By default, an event is a click on job 1 with a bid of 1.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import nan, sqrt

import pytest

from adfunnel.catalog import QUERIES
from adfunnel.plans.performance.billing import validate_ledger
from adfunnel.schemas import TRACKING
from tests.comparison import sorted_rows
from tests.made_up import (
    DAY,
    WEEK,
    at,
    event,
    make_export_lines,
    export_line,
    make_df,
    message,
    write_tables,
)

MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)
NEXT_MONDAY = date(2024, 4, 1)


def job(job_id, company_id):
    return {"id": job_id, "company_id": company_id}


def job_change(change_id, seconds, op, company_id=None):
    return {
        "change_id": change_id,
        "id": 1,
        "changed_at": at(seconds),
        "op": op,
        "company_id": company_id,
    }


def numbered_export_lines(raw_lines):
    return [
        line | {"line_id": line["line_no"], "file_name": "a.csv"}
        for line in make_export_lines(raw_lines)
    ]


def page_view(seconds, uid, path):
    return event(seconds, "view", uid=uid, dl=f"https://jobs.example{path}")


STORED = event(0)
CHANGED = event(1)
FRESH = event(2)
EARLY = event(0, uid="a", publisher_id=1.0)
LATE = event(10, uid="a", publisher_id=2.0, campaign_id=5.0)
IN_TIME, TOO_LATE = (
    event(10 + WEEK + delay, "conversion", uid="a") for delay in (0, 1)
)

# Maps each query name to its input tables and expected rows.
EXAMPLES = {
    "company_daily_funnel": (
        {
            "tracking": [event(0, bid=3.0), event(1, job_id=2.0, bid=nan)]
            + [event(2, "conversion"), event(DAY, "qualified")],
            "jobs": [job(1, 8), job(1, 7), job(2, 7)],
        },
        [
            (7, MONDAY, 2, 2, 1, 0, 0, 3.0, 0.5, None),
            (7, TUESDAY, 1, 0, 0, 1, 0, 0.0, None, 1.0),
        ],
    ),
    "top_jobs_per_company": (
        {
            "tracking": [event(0, job_id=n) for n in (1.0, 2.0, 9.0)]
            + [event(0, "conversion", job_id=3.0), event(0, "qualified", job_id=4.0)],
            "jobs": [job(n, 7) for n in (1, 2, 3, 4, 4)],
        },
        [
            (7, 1, 4.0, 0, 0, 1, 0, 0.0),
            (7, 2, 3.0, 0, 1, 0, 0, 0.0),
            (7, 3, 1.0, 1, 0, 0, 0, 1.0),
        ],
    ),
    "company_spend_as_of": (
        {
            "tracking": [
                event(9),
                event(10, bid=2.0),
                event(DAY, bid=4.0),
                event(2 * DAY, bid=8.0),
            ],
            "jobs": [job(1, 7)],
            "job_changes": [
                job_change(2, 10, "update", 9),
                job_change(1, 10, "update", 8),
                *[job_change(3, 2 * DAY, "delete")] * 2,
            ],
        },
        [
            (7, MONDAY, 1, 1.0),
            (9, MONDAY, 1, 2.0),
            (9, TUESDAY, 1, 4.0),
            (None, date(2024, 3, 27), 1, 8.0),
        ],
    ),
    "deleted_job_spend": (
        {
            "tracking": [
                event(9),
                event(10, bid=2.0),
                event(DAY),
                event(DAY + 5),
                event(2 * DAY),
            ],
            "job_changes": [
                job_change(1, 10, "delete"),
                job_change(2, 2 * DAY, "insert", 7),
            ],
        },
        [(1.0, 0.0, 3, 4.0, DAY - 5)],
    ),
    "company_statements": (
        {
            "tracking": [
                event(second, uid="a", bid=bid)
                for second, bid in ((0, 1.0), (10, 2.0), (15, 4.0), (20, 8.0))
            ]
            + [event(WEEK, bid=16.0), event(WEEK, bid=None)],
            "jobs": [job(1, 7)],
            "job_changes": [job_change(1, 15, "delete"), job_change(2, 20, "insert")],
        },
        [
            (7, MONDAY, 3, 7.0, 4.0, 2.0, 1, 1.0),
            (None, MONDAY, 1, 8.0, 0.0, 8.0, 0, 0.0),
            (None, NEXT_MONDAY, 2, 16.0, 0.0, 0.0, 2, 16.0),
        ],
    ),
    "campaign_rollup": (
        {
            "tracking": [
                event(0, uid="a"),
                event(1, "conversion", uid="a", job_id=2.0),
                event(2),
            ]
        },
        [
            ("job", 0.0, 0.0, 1.0, 2, 0, 0, 0, 2.0, 1),
            ("job", 0.0, 0.0, 2.0, 0, 1, 0, 0, 0.0, 1),
            ("group", 0.0, 0.0, None, 2, 1, 0, 0, 2.0, 1),
            ("campaign", 0.0, None, None, 2, 1, 0, 0, 2.0, 1),
            ("total", None, None, None, 2, 1, 0, 0, 2.0, 1),
        ],
    ),
    "campaign_spend_trend": (
        {"tracking": [event(0), event(DAY, bid=2.0), event(WEEK, bid=4.0)]},
        [
            (0.0, MONDAY, 1, 1.0, 0.0, 1.0, 1.0),
            (0.0, TUESDAY, 1, 2.0, 1.0, 3.0, 3.0),
            (0.0, NEXT_MONDAY, 1, 4.0, 0.0, 6.0, 7.0),
        ],
    ),
    "bid_periods": (
        {
            "tracking": [
                event(0),
                event(1, bid=nan),
                event(DAY),
                event(DAY + 1, bid=2.0),
                event(WEEK),
            ]
        },
        [
            (1.0, 0.0, 1, 1.0, None, at(0), at(DAY), 2),
            (1.0, 0.0, 2, 2.0, 1.0, at(DAY + 1), at(DAY + 1), 1),
            (1.0, 0.0, 3, 1.0, 2.0, at(WEEK), at(WEEK), 1),
        ],
    ),
    "publisher_performance": (
        {
            "tracking": [
                event(0, bid=4.0),
                event(1, bid=-1.0),
                event(2, "conversion"),
                event(3, publisher_id=5.0),
            ]
        },
        [
            (0.0, 2, 1, 0, 0, 3.0, 1.5, 3.0, None, 0.75),
            (5.0, 1, 0, 0, 0, 1.0, 1.0, None, None, 0.25),
        ],
    ),
    "publisher_click_spikes": (
        {
            "tracking": [event(-WEEK) for _ in range(9)]
            + [event(second) for second in range(10)]
        },
        [(0.0, at(0), 10, 9 / 168, sqrt(81 / 168 - (9 / 168) ** 2))],
    ),
    "local_hour_profile": (
        {
            "tracking": [
                event(0, tz=-420.0),
                event(0, "conversion", tz=60.0),
                event(0, tz=0.5),
                event(0, tz=721.0),
            ]
        },
        [
            (1, 7, 1, 0, 0, 0, 1.0, 0.0),
            (7, 23, 0, 1, 0, 0, 0.0, None),
            (None, None, 2, 0, 0, 0, 2.0, 0.0),
        ],
    ),
    "utm_channel_funnel": (
        {
            "tracking": [
                event(0, uid="a", utm_source=" École ", utm_medium=" ", bid=3.0),
                event(1, "conversion", uid="a", utm_source="école"),
            ]
        },
        [("école", "(none)", "(none)", 1, 1, 0, 0, 3.0, 1, 3.0)],
    ),
    "device_funnel": (
        {
            "tracking": [event(0, md=" TRUE", bn=" Lynx 2"), event(2, md="1")]
            + [event(1, "conversion", md="true", bn="lynx")]
        },
        [
            ("mobile", "lynx", 1, 1, 0, 0, 1.0, 1.0, 2.0),
            ("unknown", "unknown", 1, 0, 0, 0, 1.0, 0.0, 0.0),
        ],
    ),
    "ad_position_yield": (
        {
            "tracking": [
                event(second, uid="a", ed='{"position": 3}') for second in (0, 1)
            ]
            + [event(2, ed='{"position": 3'), event(3601, "conversion", uid="a")]
        },
        [(3, 2, 2.0, 1, 0.5), (None, 1, 1.0, 0, 0.0)],
    ),
    "referrer_hosts": (
        {
            "tracking": [
                event(0, uid="a", rl=url)
                for url in ("HTTP://WWW.A.example:80/x", "https://a.example?q", "")
            ]
            + [event(0, "view", job_id=None, rl="http:///x")]
        },
        [("a.example", 2, 1, 2, 0), ("(direct)", 1, 1, 1, 0), ("(other)", 1, 0, 0, 0)],
    ),
    "tracking_csv_faults": (
        {
            "tracking_csv": numbered_export_lines(
                [export_line(FRESH), "", export_line(FRESH | {"bid": "n/a"}), "1, key"]
            )
        },
        [(3, "bad_number", "a.csv", 3, False)]
        + [(4, "bad_key", "a.csv", 4, True), (4, "too_few_cells", "a.csv", 4, True)],
    ),
    "tracking_key_conflicts": (
        {
            "tracking": [STORED, CHANGED],
            "tracking_csv": numbered_export_lines(
                map(
                    export_line,
                    [STORED, CHANGED, CHANGED | {"bid": 2.0}, FRESH, FRESH, event(3)],
                )
            ),
        },
        [
            (STORED["create_time"], 1, 1, 1, "none"),
            (CHANGED["create_time"], 2, 2, 3, "update"),
            (FRESH["create_time"], 2, 1, 5, "insert"),
        ],
    ),
    "tracking_column_profile": (
        {
            "tracking": [
                {"create_time": key, "bid": bid}
                for key, bid in (("é😀", 2.0), (" ", nan), ("É😀", -1.0))
            ]
        },
        [("create_time", 0, 1, 2, None, None, 2), ("bid", 0, 1, 2, -1.0, 2.0, None)]
        + [(name, 3, 0, 0, None, None, None) for name in TRACKING.names[2:]],
    ),
    "visitor_clock_errors": (
        {
            "tracking": [
                event(0, ts=client_ts)
                for client_ts in (
                    str(at(60)),
                    str(at(61)),
                    str(at(-1)),
                    str(at(-61)),
                    "soon",
                )
            ]
        },
        [("unknown", "unknown", 5, 1, 1, 1, 2)],
    ),
    "topic_offset_gaps": (
        {
            "topic_messages": [
                message(offset) | {"msg_offset": offset} for offset in (5, 6, 10)
            ]
        },
        [(0, 7, 9, 3, at(6), at(10))],
    ),
    "message_lateness": (
        {
            "topic_messages": [
                message(second, "view")
                for second in (4000, 4000, 3821, 3820, 400, 4001)
            ]
        },
        [(0, MONDAY, 6, 3, 2, 1, 3600)],
    ),
    "replay_inflation": (
        {
            "topic_messages": [message(0, create_time="a", bid=2.0) for _ in range(3)]
            + [message(0), message(0)]
        },
        [(0.0, MONDAY, 5, 2, 8.0, 4.0)],
    ),
    "store_topic_reconciliation": (
        {
            "tracking": [event(-1), event(0), event(1), event(1), event(2, job_id=nan)],
            "topic_messages": [
                message(0),
                message(0),
                message(0),
                message(1),
                message(WEEK),
            ],
        },
        [(MONDAY, 1.0, 3, 4, 1, 2), (MONDAY, 0.0, 1, 0, 1, 0)],
    ),
    "job_key_conflicts": (
        {
            "tracking": [event(0, bid=1.5), event(1, bid=None)],
            "jobs": [job(1, 7), job(2, None), job(None, 7)] * 2
            + [job(1, 8), job(3, 7)],
        },
        [(1, 3, 2, 4, 3.0), (2, 2, 0, 0, 0.0)],
    ),
    "unmatched_jobs": (
        {
            "tracking": [
                event(0),
                event(1, job_id=1.5),
                event(2, job_id=2.0),
                event(3, "qualified", job_id=2.0),
            ],
            "jobs": [job(1, 7), job(1, None), job(2, None)],
        },
        [
            (1.5, "not_listed", 1, 1.0, at(1), at(1)),
            (2.0, "no_company", 2, 1.0, at(2), at(3)),
        ],
    ),
    "recover_missing_job_ids": (
        {
            "tracking": [
                event(
                    0, create_time=key, job_id=job_id, ed=f'{{"jobId": {json_value}}}'
                )
                for key, job_id, json_value in (
                    ("a", None, '"02"'),
                    ("b", None, "-0"),
                    ("c", nan, "2"),
                )
            ],
            "jobs": [job(2, 9), job(2, 8), job(0, 7)],
        },
        [("a", "click", 2, 8), ("b", "click", None, None)],
    ),
    "visitor_sessions": (
        {
            "tracking": [
                page_view(0, "a", "/x"),
                event(1800, uid="a"),
                event(3601, "conversion", uid="a"),
                event(0),
            ]
        },
        [
            ("a", 1, at(0), at(1800), 2, 1, 0, "https://jobs.example/x"),
            ("a", 2, at(3601), at(3601), 1, 0, 1, None),
        ],
    ),
    "visitor_retention": (
        {
            "tracking": [event(second, uid="a") for second in (0, 2 * WEEK, 2 * WEEK)]
            + [event(WEEK - 1, uid="b")]
        },
        [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 2, 1, 2, 0.5)],
    ),
    "visitor_identity_groups": (
        {
            "tracking": [
                event(0, uid=uid, id=account)
                for uid, account in ("cx", "bx", "by", "ay", ("x", None))
            ]
        },
        [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("x", "x", 1, 0)],
    ),
    "ordered_application_funnel": (
        {
            "tracking": [event(10, uid=uid) for uid in "abc"]
            + [
                event(second, "conversion", uid=uid)
                for second, uid in ((10, "a"), (15, "b"), (9, "c"))
            ]
            + [event(12, "qualified", uid=uid) for uid in "abc"]
        },
        [(1.0, 3, 2, 1, 2.5)],
    ),
    "applicant_outcomes": (
        {
            "tracking": [event(0, "conversion", uid=uid) for uid in "ab"]
            + [
                event(1, "unqualified", uid="a"),
                event(2, "qualified", uid="a"),
                event(0, uid="c"),
            ]
        },
        [(1.0, 2, 1, 0, 1, 1)],
    ),
    "search_terms": (
        {
            "tracking": [
                page_view(0, "a", "/search?q=Head++Chef"),
                page_view(1, "a", "/search?p=2&q=head%20chef#top"),
            ]
            + [page_view(2, "a", "/search?q=100%"), event(1801, "conversion", uid="a")]
        },
        [("head chef", 2, 1, 1)],
    ),
    "page_transitions": (
        {
            "tracking": [page_view(0, "a", "/jobs/1"), page_view(1, "a", "/jobs?x")]
            + [page_view(1801, "a", ""), page_view(DAY, "a", "/jobs")]
        },
        [("/jobs", "/", 1, 0.5), ("/jobs", "(exit)", 1, 0.5), ("/", "(exit)", 1, 1.0)],
    ),
    "last_click_attribution": (
        {"tracking": [EARLY, LATE, event(20, uid="a", job_id=2.0), IN_TIME, TOO_LATE]},
        [
            (
                IN_TIME["create_time"],
                1.0,
                at(10 + WEEK),
                LATE["create_time"],
                2.0,
                5.0,
                WEEK,
            ),
            (TOO_LATE["create_time"], 1.0, at(11 + WEEK), None, None, None, None),
        ],
    ),
    "linear_attribution": (
        {
            "tracking": [EARLY, event(5, uid="a", job_id=2.0, publisher_id=1.0), LATE]
            + [event(10, "conversion", uid="a"), IN_TIME, TOO_LATE]
        },
        [(1.0, 0.0, 2 / 3, 1), (2.0, 5.0, 4 / 3, 2), (None, None, 1.0, 1)],
    ),
    "markov_attribution": (
        {
            "tracking": [
                EARLY,
                LATE,
                IN_TIME,
                event(0, uid="b", publisher_id=2.0),
                event(0, uid="c", publisher_id=3.0),
            ]
        },
        [(1.0, 0.5, 1 / 3), (2.0, 1.0, 2 / 3), (3.0, 0.0, 0.0)],
    ),
    "repeat_click_spend": (
        {
            "tracking": [
                EARLY,
                LATE,
                event(20, uid="a", bid=3.0),
                event(31, uid="a"),
                event(0),
                event(0),
            ]
        },
        [
            (0.0, MONDAY, 4, 6.0, 1, 3.0),
            (1.0, MONDAY, 1, 1.0, 0, 0.0),
            (2.0, MONDAY, 1, 1.0, 1, 1.0),
        ],
    ),
    "click_flood_visitors": (
        {
            "tracking": [event(0, uid=uid) for uid in "ab" * 19]
            + [event(59, uid="a"), event(60, uid="b"), event(DAY, uid="a", job_id=2.0)]
        },
        [("a", 20, at(59), 21, 21.0, 2)],
    ),
    "related_jobs": (
        {
            "tracking": [event(0, uid="a", job_id=n) for n in (1.0, 1.0, 2.0, 3.0)]
            + [event(DAY, uid="a", job_id=n) for n in (1.0, 3.0)]
        },
        [(1.0, 1, 3.0, 2, 1.0), (1.0, 2, 2.0, 1, 0.5), (2.0, 1, 1.0, 1, 1.0)]
        + [(2.0, 2, 3.0, 1, 1.0), (3.0, 1, 1.0, 2, 1.0), (3.0, 2, 2.0, 1, 0.5)],
    ),
    "job_navigation_rank": (
        {
            "tracking": [
                event(0, uid="a"),
                event(1800, uid="a", job_id=2.0),
                event(3601, uid="a"),
                event(1, job_id=3.0),
            ]
        },
        [(1.0, 1 / 3.85, 0), (2.0, 1.85 / 3.85, 1), (3.0, 1 / 3.85, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries concurrently, since query planning dominates the runtime on small inputs."""

    def run_query(name, data_dir):
        return sorted_rows(QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            run_query, name, write_tables(tmp_path_factory.mktemp(name), **tables)
        )
        for name, (tables, _) in EXAMPLES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual, (_, expected) = results[name].result(), EXAMPLES[name]
    assert len(actual) == len(expected), actual
    for row in expected:
        assert (
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            in actual
        )


def test_every_analysis_has_an_example():
    packages = tuple(
        f"adfunnel.plans.{name}" for name in ("performance", "quality", "visitors")
    )
    assert {
        name for name, query in QUERIES.items() if query.__module__.startswith(packages)
    } == EXAMPLES.keys()


@pytest.mark.parametrize(
    ("lines", "error"), [([EARLY], "-1"), ([EARLY, LATE, LATE], r"\+1")]
)
def test_validate_ledger_rejects_missing_or_duplicate_clicks(spark, lines, error):
    with pytest.raises(
        ValueError, match=f"off by {error} lines for click {LATE['create_time']}"
    ):
        validate_ledger(
            make_df(spark, "tracking", lines), make_df(spark, "tracking", [EARLY, LATE])
        )
