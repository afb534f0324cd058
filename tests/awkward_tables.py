"""A small synthetic dataset with many ties, boundary values and malformed records.

Values are sampled from short lists and timestamps from a grid of the jobs' time thresholds, so that edge cases
such as events in the same second or gaps of exactly 30 minutes occur frequently.
"""

import json
import math
import random
from pathlib import Path

from tests.made_up import (
    DAY,
    EXPORT_HEADER,
    WEEK,
    at,
    csv_cell,
    envelope,
    event,
    make_export_lines,
    export_line,
    key_at,
    message,
    write_tables,
)

NAN = math.nan
BEFORE_1970 = -60 * 365 * DAY

_GAP_SECONDS = [
    0,
    0,
    1,
    10,
    11,
    59,
    60,
    179,
    180,
    181,
    599,
    600,
    1799,
    1800,
    1801,
    3600,
    3601,
]
_BASE_OFFSETS = [
    -2 * WEEK,
    -WEEK,
    -WEEK - 1,
    -1800,
    0,
    DAY - 5,
    2 * DAY,
    WEEK - 180,
    WEEK,
]

_EVENT_VALUES = {
    "custom_track": ["click"] * 8
    + ["conversion"] * 3
    + ["qualified", "unqualified", "Click", "click ", "", None],
    "job_id": [1.0] * 5
    + [2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 1.5, 0.0, -0.0, NAN, None, None],
    "publisher_id": [1.0, 1.0, 1.0, 2.0, 2.5, 0.0, -0.0, NAN, None],
    "campaign_id": [1.0, 1.0, 2.0, 0.0, NAN, None],
    "group_id": [1.0, 1.0, 1.0, None],
    "bid": [1.0, 1.0, 1.005, 2.675, 0.125, -0.375, -9.0, 0.0, -0.0, 250.0, NAN, None],
}
_BROWSER_VALUES = {
    "uid": ["busy"] * 10
    + [f"visitor-{n}" for n in range(14)]
    + ["", "Busy", "ä", "😀", "￮", None, None],
    "tz": [0.0, -420.0, -840.0, 720.0, 721.0, -841.0, 30.5, 1e300, math.inf, NAN, None],
    "md": ["true", " TRUE ", "False", "\ttrue", "", None],
    "bn": ["Quill 4", " quill  5 ", "ÅSK", " ", "", None],
    "utm_source": ["Feed", " feed ", "feed\t", "ÉTÉ", "  ", "", None],
    "utm_medium": ["cpc", None],
    "dt": ['a "quoted", title', " padded ", "😀😀", "", None],
    "rl": [
        *[
            "https://www.a.example/x",
            "HTTP://WWW.A.example:80",
            "http://www.www.b.example?x",
            "https://www./",
        ],
        *[
            "https://",
            " http://a.example",
            "ftp://a.example",
            "http://c.example#top",
            "",
            None,
        ],
    ],
    "dl": [
        *[
            "https://b.example",
            "https://b.example/",
            "http://b.example/jobs/1",
            "https://b.example?x=/jobs",
        ],
        *[
            "https://b.example//jobs",
            "HTTPS://b.example/jobs",
            "https://b.example/apply#/x",
            "about:blank",
            None,
        ],
        *[
            "https://b.example/search?q=Caf%C3%A9++Cook+",
            "/search?x=1&q=a%2Bb%26c=d&q=second",
            "/search?qq=no",
        ],
        *[
            "/search?q=bad%2",
            "/search?q=%+1",
            "/search?q=+",
            "/search?q&q=late",
            "/search#?q=no",
            "/a?/search?q=no",
        ],
        *["/research?q=no", "/search?q=why?#not", "/search?q=%09tab"],
    ],
    "ed": [
        *[
            '{"jobId":2}',
            '{"jobId":"003"}',
            '{"jobId":2.0}',
            '{"jobId":-2}',
            '{"jobId":" 2"}',
            '{"jobid":2}',
        ],
        *[
            '{"jobId":2',
            '{"x":{"jobId":2}}',
            '[{"jobId":2}]',
            '{"jobId":1234567890123456}',
            '{"jobId":"٢"}',
            None,
        ],
        *[
            '{"jobId":1e1}',
            '{"jobId":2} x',
            "{'jobId':2}",
            '{ "jobId" : 77, "position" : 3 } ',
        ],
    ],
}
_BAD_KEYS = [
    "",
    "no key",
    "00000000-0000-4000-8000-000000000000",
    " " + key_at(0),
    key_at(0) + "0",
]
_BAD_MESSAGES = [
    *[
        None,
        b"",
        b"[]",
        b"{}",
        b"null",
        b"\x9f\x80",
        b'{"ts": "2024-03-25 00:00:00", "job_id": 1',
        b'{"bid": 1}',
    ],
    b'{"ts": "2024-03-25 00:00:00", "job_id": 1, "custom_track": "click", "x": "\xff"}',
    b'[{"ts": "2024-03-25 00:00:00", "job_id": 1, "custom_track": "click"}]',
]
_EDGE_CASE_FIELDS = [
    *[
        {"ts": None},
        {"ts": "2024-02-30 10:00:00"},
        {"ts": "10:00:00"},
        {"ts": 5},
        {"job_id": "1"},
        {"job_id": "NaN"},
    ],
    *[
        {"bid": True},
        {"bid": [1]},
        {"bid": {"bid": 1}},
        {"bid": 3},
        {"BID": 9},
        {"extra": {"job_id": 9}},
    ],
]


def _sample_fields(rng: random.Random, field_values: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in field_values.items()}


def _random_second(rng: random.Random) -> int:
    return (
        BEFORE_1970 if rng.random() < 0.04 else rng.choice(_BASE_OFFSETS)
    ) + rng.choice(_GAP_SECONDS)


def _random_event(rng: random.Random, second: int) -> dict:
    return {
        "create_time": key_at(second + rng.random() * 0.9),
        **_sample_fields(rng, _EVENT_VALUES | _BROWSER_VALUES),
    }


def _scenario_rows() -> list[dict]:
    burst_rows = [event(3570 + 3 * n, uid="flood", publisher_id=3.0) for n in range(20)]
    burst_rows += [
        event(3570 + 3 * n + 3 * (n == 19), uid="nearly", publisher_id=3.0)
        for n in range(20)
    ]
    chained_id_rows = [
        event(n, "view", uid=f"chain-{7 * (n // 2) % 31}", id=f"chain-{(n + 1) // 2}")
        for n in range(60)
    ]
    shared_id_rows = [event(0, "view", uid=uid, id="") for uid in ("😀", "￮", None)]
    invalid_key_rows = [
        event(0, uid="timeless", create_time=key)
        for key in [*_BAD_KEYS, key_at(0) + "\n"]
    ]
    client_timestamps = [
        "",
        "soon",
        "1711324861000",
        *(str(at(skew)) for skew in (-61, -60, 60.5, 61, DAY)),
    ]
    clock_skew_rows = [
        event(0, "view", ts=timestamp) for timestamp in client_timestamps
    ]
    return (
        burst_rows
        + chained_id_rows
        + shared_id_rows
        + invalid_key_rows
        + clock_skew_rows
    )


def _export_lines(rng: random.Random, tracking_rows: list[dict]) -> list[dict]:
    rows = rng.sample(tracking_rows, 60) + [
        _random_event(rng, _random_second(rng)) for _ in range(150)
    ]
    lines = []
    for day, part in [(4, 0), (2, 1), (2, 0), (3, 0)]:
        raw_lines = [
            "",
            " ",
            ",",
            EXPORT_HEADER,
            "export interrupted",
            f"1,{key_at(0)}",
            f'"1,5","{key_at(0)}",""',
        ]
        raw_lines += [export_line(event(0, create_time=key)) for key in _BAD_KEYS]
        raw_lines += [
            export_line(event(0, bid="n/a"), "1.5"),
            export_line(event(0, tz="1,25")) + ',extra,"a,b"',
        ]
        for row in rng.choices(rows, k=90):
            overrides = rng.choice(
                [
                    {},
                    {},
                    {"bid": None},
                    {"dt": "edited"},
                    {"create_time": row["create_time"].upper()},
                ]
            )
            raw_lines.append(export_line(row | overrides))
        lines += make_export_lines(rng.sample(raw_lines, len(raw_lines)), day, part)
    return lines


def _messages(
    rng: random.Random, timestamped_rows: list[tuple[int, dict]]
) -> list[dict]:
    messages = [envelope(value) for value in _BAD_MESSAGES] + [
        message(0, **fields) for fields in _EDGE_CASE_FIELDS
    ]
    for second, row in rng.choices(timestamped_rows, k=900):
        fields = {
            name: row[name]
            for name in [*_EVENT_VALUES, "create_time"]
            if rng.random() < 0.97
        }
        value = json.dumps({"ts": str(at(second)), **fields}).encode()
        messages.append(
            envelope(
                value,
                max(second, -WEEK) + rng.choice([0, 1, -5, 180, 180.001, DAY, WEEK]),
            )
        )
    messages.sort(key=lambda row: row["appended_at"])
    offsets = [65_000, 0]
    for row in messages:
        partition = rng.choice([0, 0, 1])
        offsets[partition] += rng.choice([1] * 20 + [2, 70_000, 200_000])
        row.update(msg_partition=partition, msg_offset=offsets[partition])
    return messages


def _random_job(rng: random.Random) -> dict:
    field_values = {
        "id": [0, 1, 1, 2, 3, 4, 5, 6, 77, None],
        "company_id": [7, 8, 9, None],
        "title": ["Cook", "cook", "Élève", None],
        "category": ["care", "Kitchen", None],
        "description": ['Say "hello",\nthen work. ', "back\\slash", "", None],
    }
    return _sample_fields(rng, field_values)


def _job_records(rng: random.Random) -> list[dict]:
    columns = ["id", "company_id", "title", "category", "city", "description"]
    jobs = [_random_job(rng) for _ in range(12)] + [
        {"id": "unknown", "company_id": 99_999_999_999, "title": "Odd"}
    ]
    records = [
        ",".join(csv_cell(job.get(column), '""') for column in columns) for job in jobs
    ]
    records = [
        ",".join(columns),
        *records,
        records[0],
        "",
        ",".join(columns),
        "8,7",
        "9,7,a,b,c,d,extra",
    ]
    return [
        {"record_no": record_no, "record_text": text}
        for record_no, text in enumerate(records)
    ]


def _job_changes(rng: random.Random) -> list[dict]:
    changes = [
        {
            "change_id": change_id,
            "changed_at": at(rng.choice(_BASE_OFFSETS) + rng.choice([0, 0, 0.5, 600])),
            "op": rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            **_random_job(rng),
            "id": rng.choice([1, 1, 1, 2, 3, 9, None]),
        }
        for change_id in range(60)
    ]
    return changes + rng.sample(changes, 8)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    timestamped_rows = [
        (second, _random_event(rng, second))
        for second in (_random_second(rng) for _ in range(1200))
    ]
    tracking_rows = [row for _, row in timestamped_rows]
    tables = {
        "tracking": tracking_rows + _scenario_rows(),
        "tracking_csv": _export_lines(rng, tracking_rows),
        "topic_messages": _messages(rng, timestamped_rows),
        "jobs": [_random_job(rng) for _ in range(12)]
        + [{"id": 2, "company_id": 7, "category": "care"}, {"id": 8}] * 2,
        "job_csv": _job_records(rng),
        "job_changes": _job_changes(rng),
    }
    return write_tables(
        data_dir, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
