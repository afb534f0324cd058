"""Sliding windows of dictionary-encoded words over a batch of texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from adfunnel.llm.arrays import sizes_to_bounds, concat_ranges
from adfunnel.llm.words import ALPHANUMERIC, Words, read_bytes

_CHAR_NGRAM_SIZES = (4, 6, 8)
_WINDOW_BATCH_SIZE = 512


class WordWindows:
    """Sliding word windows. `codes` holds each word's index into `word_keys`. Text `t` spans words `word_bounds[t]` to
    `word_bounds[t + 1]` and windows `bounds[t]` to `bounds[t + 1]`."""

    def __init__(self, texts: list[bytes], size: int, stride: int):
        words = Words(texts, ALPHANUMERIC)
        codes, self.word_keys = pd.factorize(words.hashes())
        self.codes = codes.astype(np.int32)
        self.word_bounds = words.bounds
        self._size = size
        index_by_code = np.empty(len(self.word_keys), np.int32)
        index_by_code[codes] = np.arange(len(codes), dtype=np.int32)
        self._spellings = (
            words.data,
            words.starts[index_by_code] - 1,
            words.ends[index_by_code] + 1,
        )

        max_offsets = np.maximum(words.counts - size, 0)
        counts = np.where(words.counts > 0, 1 + (max_offsets + stride - 1) // stride, 0)
        self.bounds = sizes_to_bounds(counts)
        # Align the last window with the end of the text, so that only short texts need padding.
        offsets = np.minimum(
            stride * concat_ranges(0, counts), np.repeat(max_offsets, counts)
        )
        self._starts = np.repeat(words.bounds[:-1], counts) + offsets
        self._ends = np.repeat(words.bounds[1:], counts)

    def take(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word codes, shaped (step, window), and a mask that is False for padding."""
        positions = self._starts[indices] + np.arange(self._size)[:, None]
        ends = self._ends[indices]
        return self.codes[np.minimum(positions, ends - 1)], positions < ends

    def map(self, func: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `func` to batches of (codes, mask) from `take` and return one value per window."""
        values = np.empty(len(self._starts))
        for start in range(0, len(values), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            values[batch] = func(*self.take(batch))
        return values

    def character_grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (byte n-grams, word codes) per n-gram size, for the distinct words padded with a space on each side."""
        data, starts, ends = self._spellings
        for size in _CHAR_NGRAM_SIZES:
            counts = np.maximum(ends - starts - size + 1, 0)
            yield read_bytes(data, concat_ranges(starts, counts), size), np.repeat(
                np.arange(len(counts)), counts
            )
