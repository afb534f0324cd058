"""Suffix array construction over one shard's word ids, with vectorised binary search for multiple patterns."""

import numpy as np

from adfunnel.llm.arrays import run_starts

# Sentinel for the end of a text or a word absent from all patterns. Matches never cross it, so it also ends a suffix.
STOP = 0
_SYMBOL_BITS = 31


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of all non-`STOP` symbols, sorted by suffix. `symbols` must end in `STOP`.

    Uses prefix doubling (Manber and Myers, 1993), where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.flatnonzero(symbols != STOP)
    # Sentinels get the lowest ranks, all distinct, so a comparison ends at the first one.
    n_stops = size - len(suffix_array)
    rank = np.cumsum(symbols == STOP) - 1
    tied = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    depth = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_first = run_starts(keys[sort_order])
        rank[suffix_array[tied]] = n_stops + np.maximum.accumulate(
            np.where(is_first, tied, 0)
        )
        tied = tied[~(is_first & np.roll(is_first, -1))]
        keys = rank[suffix_array[tied]] * size + rank[suffix_array[tied] + depth]
        depth = 2 * depth
    return suffix_array


def find_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each pattern `patterns[start:start + length]`, return the `suffix_array` range that has it as a prefix."""
    low, high = _find_bigram_ranges(symbols, suffix_array, patterns, starts, lengths)

    def find_lower_bound(
        targets: np.ndarray, depth: int, begin: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        while len(pending := np.flatnonzero(begin < end)):
            middle = (begin[pending] + end[pending]) // 2
            below_target = symbols[suffix_array[middle] + depth] < targets[pending]
            begin[pending[below_target]], end[pending[~below_target]] = (
                middle[below_target] + 1,
                middle[~below_target],
            )
        return begin

    for depth in range(2, lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (lengths > depth))
        symbol = patterns[starts[active] + depth]
        low[active], high[active] = [
            find_lower_bound(symbol + offset, depth, low[active], high[active])
            for offset in (0, 1)
        ]
    return low, high


def _find_bigram_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Search the first two symbols as one packed integer, as they span the widest ranges and prune most patterns."""
    bigram_keys = (symbols[suffix_array].astype(np.int64) << _SYMBOL_BITS) + symbols[
        suffix_array + 1
    ]
    padded = np.append(patterns, [STOP, STOP]).astype(np.int64)
    first, second = (
        np.where(lengths > depth, padded[starts + depth], STOP) for depth in (0, 1)
    )
    min_keys = (first << _SYMBOL_BITS) + second
    n_wildcards = np.maximum(2 - lengths, 0).astype(np.int64)
    return np.searchsorted(bigram_keys, min_keys), np.searchsorted(
        bigram_keys, min_keys + (1 << _SYMBOL_BITS * n_wildcards)
    )


def match_lengths(
    symbols: np.ndarray, positions: np.ndarray, patterns: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix lengths of `symbols` at `positions` and `patterns` at `starts`, up to a `STOP`."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    depth = 0
    while len(active):
        lengths[active] = depth
        symbol = symbols[positions[active] + depth]
        active = active[(symbol == patterns[starts[active] + depth]) & (symbol != STOP)]
        depth = depth + 1
    return lengths
