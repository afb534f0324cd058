"""Tests for the vectorised text helpers, checked against plain Python implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adfunnel.llm.arrays import bounded_slices, distinct_in_segments
from adfunnel.llm.suffix_array import STOP, find_ranges, build_suffix_array
from adfunnel.llm.words import ALPHANUMERIC, LOWER_CASE, VERBATIM, Words
from tests.llm.corpus import lower, words_of

texts = st.lists(st.text("aAbZ0_ \t\n\x0b\x00\x1c.é 😀", max_size=60), max_size=6)


@settings(deadline=None)
@given(texts)
def test_tokenization_matches_python_and_hashes_identify_words(batch):
    tokenizers = {
        VERBATIM: words_of,
        LOWER_CASE: lambda text: words_of(lower(text)),
        ALPHANUMERIC: lambda text: re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)
        ),
    }
    for normalization, tokenize in tokenizers.items():
        words = Words([text.encode() for text in batch], normalization)
        expected = [word.encode() for text in batch for word in tokenize(text)]
        assert words.spellings().to_pylist() == expected
        assert words.counts.tolist() == [len(tokenize(text)) for text in batch]
        assert (
            len(set(zip(expected, words.hashes())))
            == len(set(expected))
            == len(set(words.hashes()))
        )


def test_long_words_are_hashed_without_truncation():
    words = [b"x" * 5000 + suffix for suffix in (b"a", b"b", b"", b"\0")] + [
        b"a" * 8 + b"b" * 8 + b"c" * 8
    ]
    hashes = Words(
        [*words, b"a" * 8 + b"c" * 8 + b"b" * 8, words[0]], VERBATIM
    ).hashes()
    assert len(set(hashes)) == 6 and hashes[0] == hashes[-1]


def test_distinct_in_segments_and_bounded_slices():
    values, counts, offsets = distinct_in_segments(
        np.array([3, 1, 3, 3, 3]), np.array([0, 3, 3, 5, 5])
    )
    assert (values.tolist(), counts.tolist(), offsets.tolist()) == (
        [1, 3, 3],
        [1, 2, 2],
        [0, 2, 2, 3, 3],
    )
    assert list(bounded_slices(np.array([2, 3, 9, 0, 4, 2]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=80),
    st.lists(st.integers(1, 2), min_size=1, max_size=7),
)
def test_suffix_array_finds_every_occurrence(text, pattern):
    symbols = np.array([*text, STOP])
    suffix_array = build_suffix_array(symbols)
    (low,), (high,) = find_ranges(
        symbols,
        suffix_array,
        np.array(pattern),
        np.array([0]),
        np.array([len(pattern)]),
    )
    assert sorted(suffix_array[low:high]) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]
