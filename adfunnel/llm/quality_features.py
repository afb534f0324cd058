"""Language-agnostic text quality features based on character, word, line and repetition statistics."""

import string

import numpy as np

from adfunnel.llm.arrays import distinct_in_segments, segment_ids, reduce_segments
from adfunnel.llm.words import VERBATIM, Words, ngram_hashes

# The last two byte classes are non-ASCII bytes and control characters.
_BYTE_CLASSES = [
    *map(
        str.encode,
        (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " \t",
            "\n",
            ".",
            ",;:",
            "!?",
        ),
    ),
    *map(str.encode, ("#*$%&", "|<>", "()[]{}\"'`", "+-/=@\\^_~")),
    bytes(range(128, 256)),
    bytes([*range(9), *range(14, 32), 127]),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
_WORD_LENGTH_BIN_EDGES = (2, 4, 8, 16)
_REPETITION_NGRAM_SIZES = (1, 2, 3, 8)


def text_features(texts: list[bytes]) -> np.ndarray:
    """Compute one row of finite feature values per text, without truncation. Empty texts yield all zeros."""
    words = Words(texts, VERBATIM)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_ratios = (
        histograms
        @ _BYTE_CLASS_MATRIX
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )
    line_stats = np.array([_line_features(text) for text in texts])
    return np.column_stack(
        [
            byte_ratios,
            line_stats,
            np.log1p(words.counts),
            _word_length_distribution(words),
            *_repetition_features(words),
        ]
    )


def _line_features(text: bytes) -> tuple[float, ...]:
    """Return log1p of mean line length and the fractions of duplicate lines, their bytes, and sentence-ending lines."""
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    if not lines:
        return 0.0, 0.0, 0.0, 0.0
    unique_lines = set(lines)
    n_bytes = sum(map(len, lines))
    n_terminated = sum(line[-1] in b'.!?"' for line in lines)
    n_dup_lines = len(lines) - len(unique_lines)
    n_dup_bytes = n_bytes - sum(map(len, unique_lines))
    return (
        np.log1p(n_bytes / len(lines)),
        n_dup_lines / len(lines),
        n_dup_bytes / n_bytes,
        n_terminated / len(lines),
    )


def _word_length_distribution(words: Words) -> np.ndarray:
    n_bins = len(_WORD_LENGTH_BIN_EDGES) + 1
    flat_indices = segment_ids(words.bounds) * n_bins + np.searchsorted(
        _WORD_LENGTH_BIN_EDGES, words.ends - words.starts, "right"
    )
    counts = np.bincount(flat_indices, minlength=len(words.counts) * n_bins).reshape(
        -1, n_bins
    )
    return counts / np.maximum(words.counts, 1)[:, None]


def _repetition_features(words: Words) -> list[np.ndarray]:
    """For each n-gram size, compute the fractions of n-grams that repeat any earlier one and the most frequent one."""
    hashes, ratios = words.hashes(), []
    for size in _REPETITION_NGRAM_SIZES:
        starts, bounds = words.windows(size)
        _, counts, distinct_bounds = distinct_in_segments(
            ngram_hashes(hashes, size)[starts], bounds
        )
        for operation in (np.add, np.maximum):
            ratios.append(
                reduce_segments(operation, counts - 1, distinct_bounds)
                / np.maximum(np.diff(bounds), 1)
            )
    return ratios
