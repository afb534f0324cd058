"""Vectorised word tokenisation and hashing for batches of UTF-8 texts, without a Python object per word."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from adfunnel.llm.arrays import (
    sizes_to_bounds,
    concat_ranges,
    reduce_segments,
    splitmix64,
)

# Regex for a word delimited by ASCII whitespace, for use with Spark's built-in functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_WORD_BATCH_SIZE = 1 << 16
_NGRAM_BASE = np.uint64(0xD1342543DE82EF95)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables for tokenisation: each maps separators to spaces, and some also lowercase A to Z.
VERBATIM = _build_translation_table(_WHITE_SPACE)
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
).lower()


def read_bytes(
    data: np.ndarray, offsets: np.ndarray | slice, counts: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each offset as a little-endian integer. `data` must end in seven bytes of padding."""
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=1)[offsets]
        & _LOW_BYTE_MASKS[counts]
    )


class Words:
    """A tokenised batch of texts. Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans words `bounds[t]` to
    `bounds[t + 1]`, and its bytes begin at `data[text_starts[t]]`. Every text is padded with a space on each side.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = self.data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text_starts = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(sizes_to_bounds(self.ends - self.starts)),
            pa.py_buffer(self.data[self.data != _SPACE]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, stable across batches."""
        hashes = np.empty(len(self.starts), np.uint64)
        for start in range(0, len(hashes), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            hashes[batch] = _hash_spans(
                self.data, self.starts[batch], self.ends[batch] - self.starts[batch]
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `size`-word window within a text, and the bounds of each text's windows."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_bounds(counts)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing its eight-byte chunk hashes. Chunks after the first are salted with their offset."""
    hashes = splitmix64(
        read_bytes(data, starts, np.minimum(lengths, 8))
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = read_bytes(
        data, starts[span_ids] + offsets, np.minimum(lengths[span_ids] - offsets, 8)
    )
    hashes[long_spans] += reduce_segments(
        np.add,
        splitmix64(splitmix64(chunks) + offsets.astype(np.uint64)),
        sizes_to_bounds(n_extra_chunks),
    )
    return splitmix64(hashes)


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every complete n-gram of `size` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes *= _NGRAM_BASE
        hashes += word_hashes[offset : offset + count]
    return splitmix64(hashes)
