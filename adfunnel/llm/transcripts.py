"""Parse raw chat transcripts into canonical turns with a hidden Markov model.

A line's hidden state is a role plus whether the line opens that role's turn, continues it, or is blank. Features are
conditionally independent given the state. Training aggregates counts from all labelled transcripts into fixed-size
tables. Viterbi decoding then finds each transcript's most likely states row by row, so it needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from adfunnel.llm.arrays import sizes_to_bounds
from adfunnel.llm.batches import map_texts, to_struct_array
from adfunnel.llm.frames import with_struct_fields
from adfunnel.llm.transcript_lines import (
    FEATURE_SIZES,
    SPEAKER_FEATURES,
    Line,
    parse_lines,
)

ROLES = ("user", "assistant", "system")
# The ChatML tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_OPENS, _CONTINUES, _BLANK = range(3)
_ROLE_OF_STATE, _PART_OF_STATE = np.divmod(np.arange(3 * len(ROLES)), 3)
_NUM_STATES = len(_ROLE_OF_STATE)
# The count table has a row per state, with a column per feature value, per previous state, and for the sequence start.
_FEATURE_BOUNDS = sizes_to_bounds(FEATURE_SIZES)
_NUM_COUNT_COLUMNS = int(_FEATURE_BOUNDS[-1]) + _NUM_STATES + 1
_PRIOR_LINES = 5.0
_POOLED_SHARE = 0.01

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = """struct<turns: array<struct<role: string, text: string>>, text: string,
    assistant_spans: array<struct<start: long, end: long>>>"""


@dataclass(frozen=True)
class RoleModel:
    """HMM log probabilities: initial (`first`), transition (`steps[from, to]`) and `emissions[feature value, state]`."""

    first: np.ndarray
    steps: np.ndarray
    emissions: np.ndarray


def train_role_model(transcripts: DataFrame) -> RoleModel:
    """Fit the HMM on all rows of `text` and `turn_starts`, a list of each turn's first `line` (0-based) and `role`.

    Rows whose list is null or empty, or contains a null or an unknown role, are ignored. With no valid rows the model
    falls back to its prior: markers open turns, the user speaks first, and user and assistant alternate.
    """
    cells = transcripts.select(
        explode(map_texts(_count_table_indices, "array<int>", "turn_starts")).alias(
            "cell"
        )
    )
    counts = np.zeros(_NUM_STATES * _NUM_COUNT_COLUMNS)
    for cell, count in cells.groupBy("cell").count().collect():
        counts[cell] = count
    *emission_counts, transition_counts = np.hsplit(
        counts.reshape(_NUM_STATES, _NUM_COUNT_COLUMNS), _FEATURE_BOUNDS[1:]
    )
    emission_counts[0][
        np.arange(_NUM_STATES), (_PART_OF_STATE == _OPENS).astype(int)
    ] += (10 * _PRIOR_LINES)
    transitions = _log_probabilities(
        np.where(_transition_prior() > 0, transition_counts.T + _transition_prior(), 0)
    )
    # Condition speaker features on a marker; otherwise a missing marker would penalise a new turn once per feature.
    emission_probs = [
        (
            np.insert(_smooth_emissions(table[:, 1:]), 0, 1, axis=1)
            if feature in SPEAKER_FEATURES
            else _smooth_emissions(table)
        )
        for feature, table in enumerate(emission_counts)
    ]
    return RoleModel(
        transitions[-1], transitions[:-1], np.log(np.hstack(emission_probs)).T
    )


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Convert each raw `text` to ChatML and add these columns, overwriting any of the same name:

    - `turns`: each turn's `role` and `text`, stripped of its marker and surrounding whitespace, with LF line endings.
    - `assistant_spans`: `start` and `end` code point offsets of assistant content in the new text, end token included.

    ChatML tokens inside a turn are escaped with a space after the '<' to prevent turn injection. Null and blank texts
    produce no turns and an empty text; long texts are not truncated. Ties between paths are broken in `ROLES` order.
    Rows are parsed independently, so duplicate rows give the same result and empty input gives empty output.
    """
    return with_struct_fields(
        transcripts, map_texts(partial(_format_batch, model), _RESULT_SCHEMA)
    )


def viterbi(
    model: RoleModel, log_likelihoods: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Decode the most likely state path from each line's per-state `log_likelihoods`, vectorised across sequences."""
    lengths = np.diff(bounds)
    best_scores = log_likelihoods.copy()
    backpointers = np.zeros(log_likelihoods.shape, np.int8)
    best_scores[bounds[:-1][lengths > 0]] += model.first
    lines_by_step = [
        bounds[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    for lines in lines_by_step:
        path_scores = best_scores[lines - 1, :, None] + model.steps
        backpointers[lines] = path_scores.argmax(axis=1)
        best_scores[lines] += path_scores.max(axis=1)
    states = best_scores.argmax(axis=1)
    for lines in reversed(lines_by_step):
        states[lines - 1] = backpointers[lines, states[lines]]
    return states


def _transition_prior() -> np.ndarray:
    """Return transition pseudo-counts, with initial-state counts in the last row. Only a new turn can change role."""
    opens_turn = _PART_OF_STATE == _OPENS
    previous_role = np.append(_ROLE_OF_STATE, -1)[:, None]
    expected_role = np.where(
        previous_role == ROLES.index("user"),
        ROLES.index("assistant"),
        ROLES.index("user"),
    )
    return np.where(
        opens_turn,
        np.where(_ROLE_OF_STATE == expected_role, 1.0, 0.1),
        _ROLE_OF_STATE == previous_role,
    )


def _smooth_emissions(counts: np.ndarray) -> np.ndarray:
    """Smooth each state's emission probabilities towards the pooled distribution, so unseen values favour no state."""
    pooled = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    per_state = (counts + _PRIOR_LINES * pooled) / (
        counts.sum(axis=1, keepdims=True) + _PRIOR_LINES
    )
    return np.where(
        counts.any(axis=0),
        (1 - _POOLED_SHARE) * per_state + _POOLED_SHARE * pooled,
        pooled,
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)


def _feature_columns(lines: list[Line]) -> np.ndarray:
    return (
        np.array([line.features for line in lines], np.int64).reshape(
            -1, len(FEATURE_SIZES)
        )
        + _FEATURE_BOUNDS[:-1]
    )


def _count_table_indices(texts: list[bytes], turn_starts: pa.Array) -> pa.Array:
    """Return the flat indices of the count table cells to increment for each transcript."""
    cells = []
    for text, starts in zip(texts, turn_starts.to_pylist()):
        lines = parse_lines(text.decode(errors="replace"))
        states = _labelled_states(lines, starts or [])
        transition_columns = _FEATURE_BOUNDS[-1] + np.append(_NUM_STATES, states)[:-1]
        columns = np.column_stack(
            [_feature_columns(lines[len(lines) - len(states) :]), transition_columns]
        )
        cells.append(
            (states[:, None] * _NUM_COUNT_COLUMNS + columns).ravel().astype(np.int32)
        )
    return pa.array(cells, pa.list_(pa.int32()))


def _labelled_states(lines: list[Line], starts: list[dict | None]) -> np.ndarray:
    """Return the state of each line from the first turn onwards, or an empty array if the labels are invalid."""
    is_valid = all(
        start and start["line"] is not None and start["role"] in ROLES
        for start in starts
    )
    roles = (
        {start["line"]: ROLES.index(start["role"]) for start in starts}
        if is_valid
        else {}
    )
    states, role = [], None
    for line_index, line in enumerate(lines):
        role = roles.get(line_index, role)
        if role is not None:
            states.append(
                3 * role
                + (
                    _OPENS
                    if line_index in roles
                    else _CONTINUES if line.text.strip() else _BLANK
                )
            )
    return np.array(states, np.int64)


def _format_batch(model: RoleModel, texts: list[bytes]) -> pa.Array:
    stripped = (text.decode(errors="replace").strip() for text in texts)
    transcripts = [parse_lines(text) if text else [] for text in stripped]
    bounds = sizes_to_bounds([len(lines) for lines in transcripts])
    columns = _feature_columns([line for lines in transcripts for line in lines])
    states = viterbi(
        model, sum(model.emissions[column] for column in columns.T), bounds
    )
    turns = [
        _group_into_turns(lines, path)
        for lines, path in zip(transcripts, np.split(states, bounds[1:-1]))
    ]
    rendered, spans = zip(*map(_render_chatml, turns))
    return to_struct_array(
        turns=pa.array(turns, _TURNS_TYPE),
        text=pa.array(rendered),
        assistant_spans=pa.array(spans, _SPANS_TYPE),
    )


def _group_into_turns(lines: list[Line], states: np.ndarray) -> list[tuple[str, str]]:
    turns = []
    for start, end in pairwise(
        [*np.flatnonzero(_PART_OF_STATE[states] == _OPENS), len(lines)]
    ):
        first_line, *rest = lines[start:end]
        text = "\n".join(
            [first_line.text[first_line.marker_end :], *(line.text for line in rest)]
        )
        turns.append((ROLES[_ROLE_OF_STATE[states[start]]], text.strip()))
    return turns


def _render_chatml(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    parts, spans, offset = [], [], 0
    for role, text in turns:
        for token in (TURN_START, TURN_END):
            text = text.replace(token, f"< {token[1:]}")
        header = f"{TURN_START}{role}\n"
        body = f"{text}{TURN_END}"
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans
