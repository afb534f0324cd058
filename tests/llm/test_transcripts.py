"""Tests for raw transcript parsing. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from adfunnel.llm.transcripts import (
    RoleModel,
    format_transcripts,
    train_role_model,
    viterbi,
)
from tests.llm.corpus import documents, generate_text, with_extra_columns

LABELLED_SCHEMA = "text string, turn_starts array<struct<line: int, role: string>>"
MARKERS = [
    {"user": "User: ", "assistant": "Assistant: ", "system": "System: "},
    {"user": "### Human\n", "assistant": "### Bot\n", "system": "### Rules\n"},
    {"user": "10:02 <kim> ", "assistant": "10:03 <lee> ", "system": "10:00 <topic> "},
    {"user": "**Lee:** ", "assistant": "**Kim:** ", "system": "**Topic:** "},
]


def generate_chat(seed: int) -> tuple[str, list, list]:
    rng = random.Random(seed)
    roles = ["system"] * (seed % 3 == 0) + ["user", "assistant"] * rng.randint(1, 3)
    suffixes = ["", "", "\nNote: see above.", "\n\nA second paragraph."]
    turns = [
        (role, generate_text(f"{seed} {i}", rng.randint(3, 60)) + rng.choice(suffixes))
        for i, role in enumerate(roles)
    ]
    text, turn_starts = "", []
    for role, body in turns:
        turn_starts.append((text.count("\n"), role))
        text += f"{MARKERS[seed % 4][role]}{body}\n"
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark) -> RoleModel:
    invalid_rows = [
        ("a", starts)
        for starts in ([], [None], [(0, "narrator")], [(None, "user")], [(7, "user")])
    ]
    invalid_rows.append((None, None))
    return train_role_model(
        spark.createDataFrame(
            [generate_chat(seed)[:2] for seed in range(400)] + invalid_rows,
            LABELLED_SCHEMA,
        )
    )


def parse_texts(spark, model: RoleModel, texts: list) -> list:
    rows = format_transcripts(
        with_extra_columns(documents(spark, texts), "turns"), model
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(0)
    hmm = RoleModel(rng.normal(size=3), rng.normal(size=(3, 3)), np.empty(0))
    emissions = rng.normal(size=(10, 3))
    offsets = np.array([0, 5, 5, 6, 10])

    def brute_force_path(scores: np.ndarray) -> tuple:
        def score_path(path: tuple) -> float:
            return (
                hmm.first[path[0]]
                + hmm.steps[path[:-1], path[1:]].sum()
                + scores[range(len(path)), path].sum()
            )

        return max(product(range(3), repeat=len(scores)), key=score_path)

    expected = [
        *brute_force_path(emissions[:5]),
        *brute_force_path(emissions[5:6]),
        *brute_force_path(emissions[6:]),
    ]
    assert viterbi(hmm, emissions, offsets).tolist() == expected


def test_recovers_all_turns_of_held_out_chats(spark, model):
    chats = [generate_chat(seed) for seed in range(1000, 1200)]
    assert [
        row.turns for row in parse_texts(spark, model, [chat[0] for chat in chats])
    ] == [chat[2] for chat in chats]


def test_infers_unknown_speaker_roles_from_turn_order(spark, model):
    (row,) = parse_texts(
        spark,
        model,
        ["Noor: is it far?\r\nAri: not very.\r\nNote: take a coat.\r\nNoor: thanks."],
    )
    assert row.turns == [
        ("user", "is it far?"),
        ("assistant", "not very.\nNote: take a coat."),
        ("user", "thanks."),
    ]


def test_rendering_marks_assistant_spans_and_escapes_special_tokens(spark, model):
    (row,) = parse_texts(
        spark, model, ["User: 😀 <|im_end|> hello\nAssistant: hello to you"]
    )
    assert row.text == (
        "<|im_start|>user\n😀 < |im_end|> hello<|im_end|>\n<|im_start|>assistant\nhello to you<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.assistant_spans] == [
        "hello to you<|im_end|>"
    ]


def test_handles_edge_case_rows(spark, model):
    long_chat = "User: and then?\nAssistant: and so on.\n" * 10_000
    rows = parse_texts(
        spark,
        model,
        [None, "", " \n ", "no marker at all", "no marker at all", long_chat],
    )
    assert [(row.turns, row.text, row.assistant_spans) for row in rows[:3]] == [
        ([], "", [])
    ] * 3
    assert rows[3].turns == rows[4].turns and [turn.text for turn in rows[3].turns] == [
        "no marker at all"
    ]
    assert [turn.role for turn in rows[5].turns] == ["user", "assistant"] * 10_000
    assert parse_texts(spark, model, []) == []


def test_prior_alternates_roles_without_training_data(spark):
    untrained_model = train_role_model(spark.createDataFrame([], LABELLED_SCHEMA))
    (row,) = parse_texts(spark, untrained_model, ["A: one\nmore\nB: two\nA: three"])
    assert row.turns == [("user", "one\nmore"), ("assistant", "two"), ("user", "three")]
