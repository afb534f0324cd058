"""Deduplicate passages across documents with a sparse suffix array (based on Grabowski and Raniszewski, 2015).

The minimiser of a window of `min_words` words is the short word n-gram (seed) in it with the lowest hash.
Identical windows have their minimiser at the same offset, so only suffixes that start at a minimiser need sorting:

1. Keep the minimisers whose seed occurs in at least two documents.
2. Sort their suffixes globally. Each suffix includes the surrounding words covered by its windows.
3. Compare adjacent suffixes to extend matches to the right, then extend them to the left until they span a window.

The array is range-partitioned and processed in blocks, so a passage shared by most documents does not cause task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, inline, struct, when

from adfunnel.llm.arrays import (
    sizes_to_bounds,
    distinct_in_segments,
    segment_ids,
    reduce_segments,
    run_starts,
    splitmix64,
)
from adfunnel.llm.batches import to_list_array, map_texts, to_struct_array
from adfunnel.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    keyed_texts,
    temp_column_name,
    staged,
    with_struct_fields,
)
from adfunnel.llm.words import VERBATIM, Words, ngram_hashes
from adfunnel.operators.keyed import join_lookup

_SUFFIXES_SCHEMA = (
    "array<struct<seed: long, after: binary, before: binary, positions: array<long>>>"
)
_MATCHES_SCHEMA = "document long, text_hash long, positions array<long>, start long, end long, open_window long"
_RESULT_SCHEMA = "struct<text: binary, n_words: long, n_removed: long, removed_spans: array<struct<start: long, end: long>>>"
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class _WindowSizes:
    window: int
    seed: int

    @property
    def reach(self) -> int:
        """Number of words in a window that are outside its seed."""
        return self.window - self.seed


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 20
) -> DataFrame:
    """Remove from `text` any passage of at least `min_words` words also found in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared by case-sensitive hash. `seed_words` affects only performance.
    Every row is returned with its updated `text`, original `n_words`, `n_removed` and `removed_spans` (zero-based word
    indices, end exclusive). These overwrite input columns of the same name; other columns are unchanged.

    Null, empty and short texts are unchanged, and long texts are searched in full. Repeats within a document are kept.
    Rows with the same `doc_id` count as one document and are not deduplicated against each other; null ids sort last.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    sizes = _WindowSizes(min_words, seed_words)
    suffix_array = _sparse_suffix_array(keyed_texts(docs), sizes)
    matches = _resolve_block_boundaries(
        staged(suffix_array.mapInArrow(partial(_match_blocks, sizes), _MATCHES_SCHEMA))
    )
    occurrences = matches.withColumn("position", explode("positions"))
    span = struct(
        *((col("position") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    spans_col = temp_column_name()
    has_text_col = temp_column_name()
    docs_with_spans = join_on_row_key(
        docs,
        staged(occurrences.groupBy(ROW_KEY).agg(collect_set(span).alias(spans_col))),
        "left",
    )
    deduplicated = with_struct_fields(
        docs_with_spans.withColumn(has_text_col, col("text").isNotNull()),
        map_texts(_remove_spans, _RESULT_SCHEMA, spans_col),
    )
    return deduplicated.withColumn(
        "text", when(col(has_text_col), col("text").cast("string"))
    ).drop(spans_col, has_text_col)


def _sparse_suffix_array(texts: DataFrame, sizes: _WindowSizes) -> DataFrame:
    """Return the sorted suffixes that start at shared minimisers. A seed's words are represented by its hash."""
    seeds_by_doc = texts.select(
        *ROW_KEY,
        map_texts(partial(_distinct_seeds, sizes), "array<long>").alias("seeds")
    )
    seeds = staged(seeds_by_doc.select(*ROW_KEY, explode("seeds").alias("seed")))
    seed_flags = seeds.groupBy("seed").agg(
        (F.min("document") < F.max("document")).alias("shared")
    )
    shared_seeds = join_lookup(seeds, seed_flags.where("shared"), ["seed"], "left_semi")
    candidates = join_lookup(
        texts,
        shared_seeds.groupBy(ROW_KEY).agg(collect_set("seed").alias("seeds")),
        ROW_KEY,
        "inner",
    )
    seeds_by_doc = candidates.select(
        *ROW_KEY,
        map_texts(partial(_suffixes, sizes), _SUFFIXES_SCHEMA, "seeds").alias(
            "suffixes"
        )
    )
    sort_cols = ["seed", "after", *ROW_KEY]
    return (
        seeds_by_doc.select(*ROW_KEY, inline("suffixes"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def _resolve_block_boundaries(matches: DataFrame) -> DataFrame:
    """Resolve windows at block boundaries, treating occurrences outside the earliest document as duplicates."""
    is_unresolved = col("open_window").isNotNull()
    earliest = (
        matches.where(is_unresolved)
        .groupBy("open_window")
        .agg(F.min("document").alias("earliest"))
    )
    candidates = join_lookup(
        matches.where(is_unresolved), earliest, ["open_window"], "inner"
    )
    return matches.where(~is_unresolved).unionByName(
        candidates.where(col("document") > col("earliest")).drop("earliest")
    )


def _minimisers(words: Words, hashes: np.ndarray, sizes: _WindowSizes) -> pd.DataFrame:
    """Return each minimiser's `text` index, `seed`, `position` and the word range [`first`, `end`) of its windows."""
    seeds = ngram_hashes(hashes, sizes.seed)
    rolling_min = (seeds & _HIGH_32_BITS_MASK) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width <= sizes.reach:
        step = min(width, sizes.reach + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts, _ = words.windows(sizes.window)
    min_positions = (rolling_min[window_starts] & ~_HIGH_32_BITS_MASK).astype(np.int64)
    run_offsets = np.flatnonzero(run_starts(min_positions))
    position = min_positions[run_offsets]
    first = window_starts[run_offsets]
    return pd.DataFrame(
        {
            "text": np.searchsorted(words.bounds, position, "right") - 1,
            "seed": seeds[position].view(np.int64),
            "position": position,
            "first": first,
            "end": first
            + np.diff(run_offsets, append=len(min_positions))
            - 1
            + sizes.window,
        }
    )


def _distinct_seeds(sizes: _WindowSizes, texts: list[bytes]) -> pa.Array:
    words = Words(texts, VERBATIM)
    minimisers = _minimisers(words, words.hashes(), sizes)
    seeds, _, bounds = distinct_in_segments(
        minimisers["seed"].to_numpy(),
        np.searchsorted(minimisers["position"], words.bounds),
    )
    return to_list_array(seeds, bounds)


def _suffixes(
    sizes: _WindowSizes, texts: list[bytes], shared_seeds: pa.Array
) -> pa.Array:
    """Return each text's suffixes with a shared seed, merging duplicates within a text and listing all positions."""
    words = Words(texts, VERBATIM)
    hashes = words.hashes()
    minimisers = _minimisers(words, hashes, sizes)
    minimisers = minimisers[minimisers["seed"].isin(shared_seeds.flatten().to_numpy())]
    codes = hashes.astype(np.uint32)
    text_offsets = words.bounds.tolist()
    suffixes = [{} for _ in texts]
    for text_index, seed, position, first, end in minimisers.itertuples(index=False):
        after = codes[position + sizes.seed : end].tobytes()
        before = codes[first:position][::-1].tobytes()
        suffixes[text_index].setdefault((seed, after, before), []).append(
            position - text_offsets[text_index]
        )
    fields = {
        "seed": pa.int64(),
        "after": pa.binary(),
        "before": pa.binary(),
        "positions": pa.list_(pa.int64()),
    }
    return pa.array(
        [
            [(*key, positions) for key, positions in text_suffixes.items()]
            for text_suffixes in suffixes
        ],
        pa.list_(pa.struct(fields)),
    )


def _unpack_word_codes(codes: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word codes into a zero-padded matrix and a mask of its non-padding cells."""
    mask = np.arange(width) < pc.binary_length(codes).to_numpy()[:, None] // 4
    matrix = np.zeros(mask.shape, np.uint64)
    matrix[mask] = np.frombuffer(b"".join(codes.to_pylist()), np.uint32)
    return matrix, mask


def _match_blocks(
    sizes: _WindowSizes, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        if block.num_rows:
            yield from _match_block(block, sizes)


def _match_block(
    block: pa.RecordBatch, sizes: _WindowSizes
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a suffix array block, with `start` and `end` as word offsets from `positions`.

    The first and last seeds may continue in other blocks, so their windows that are not duplicates within this block
    are also returned, with a fingerprint in `open_window`.
    """
    seed = block["seed"].to_numpy()
    document = block["document"].to_numpy()
    (after, has_after), (before, has_before) = (
        _unpack_word_codes(block[side], sizes.reach) for side in ("after", "before")
    )
    n_after = has_after.sum(axis=1)
    n_before = has_before.sum(axis=1)
    prefix_mask = np.logical_and.accumulate(
        (after[1:] == after[:-1]) & has_after[1:] & has_after[:-1], axis=1
    )
    common_prefix = np.concatenate(
        [[-1], np.where(seed[1:] == seed[:-1], prefix_mask.sum(axis=1), -1)]
    )
    at_boundary = (seed == seed[0]) | (seed == seed[-1])

    def build_match_batch(
        rows: np.ndarray, *values: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        locations = block.select([*ROW_KEY, "positions"]).take(rows)
        return pa.record_batch(
            [*locations.columns, *values],
            [*locations.schema.names, "start", "end", "open_window"],
        )

    start, end = np.zeros((2, len(seed)), np.int64)
    left_hashes = seed.view(np.uint64)
    for n_left in range(sizes.reach + 1):
        n_right = sizes.reach - n_left
        if n_left:
            left_hashes = splitmix64(left_hashes + before[:, n_left - 1])
        rows = np.flatnonzero((n_before >= n_left) & (n_after >= n_right))
        prefix_group_ids = np.cumsum(common_prefix < n_right)[rows]
        is_duplicate = _occurs_in_earlier_document(
            splitmix64(prefix_group_ids) ^ left_hashes[rows], document[rows]
        )
        duplicates = rows[is_duplicate]
        unresolved = rows[~is_duplicate & at_boundary[rows]]
        start[duplicates], end[duplicates] = -n_left, np.maximum(
            end[duplicates], sizes.seed + n_right
        )
        right_hashes = splitmix64(
            after[unresolved, :n_right] + splitmix64(np.arange(n_right))
        ).sum(axis=1, dtype=np.uint64)
        starts = np.full(len(unresolved), -n_left)
        yield build_match_batch(
            unresolved,
            starts,
            starts + sizes.window,
            (left_hashes[unresolved] + right_hashes).view(np.int64),
        )
    duplicates = np.flatnonzero(end)
    yield build_match_batch(
        duplicates,
        start[duplicates],
        end[duplicates],
        pa.nulls(len(duplicates), pa.int64()),
    )


def _occurs_in_earlier_document(
    window_hashes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id."""
    group_ids, unique_hashes = pd.factorize(window_hashes)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them, including their trailing whitespace."""
    words = Words(texts, VERBATIM)
    text_indices, flat_spans = (
        segment_ids(
            sizes_to_bounds(pc.list_value_length(spans).fill_null(0).to_numpy())
        ),
        spans.flatten(),
    )
    # Pad each text by one position so that spans from adjacent texts are not merged.
    text_offsets = sizes_to_bounds(words.counts + 1)
    starts, ends = (
        np.sort(flat_spans.field(bound).to_numpy() + text_offsets[text_indices])
        for bound in ("start", "end")
    )
    is_new_span = np.concatenate(
        [np.ones(min(len(starts), 1), bool), starts[1:] > ends[:-1]]
    )
    text_indices = text_indices[is_new_span]
    starts = starts[is_new_span] - text_offsets[text_indices]
    ends = ends[np.roll(is_new_span, -1)] - text_offsets[text_indices]
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    cleaned_texts = list(texts)
    for text_index in np.unique(text_indices):
        span_slice = slice(bounds[text_index], bounds[text_index + 1])
        byte_offsets = (
            words.starts[words.bounds[text_index] : words.bounds[text_index + 1]]
            - words.text_starts[text_index]
        )
        byte_offsets = np.append(byte_offsets, len(texts[text_index]))
        retained_ranges = zip(
            [0, *byte_offsets[ends[span_slice]]],
            [*byte_offsets[starts[span_slice]], len(texts[text_index])],
        )
        cleaned_texts[text_index] = b"".join(
            texts[text_index][start:end] for start, end in retained_ranges
        )
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.binary()),
        n_words=words.counts,
        n_removed=reduce_segments(np.add, ends - starts, bounds),
        removed_spans=to_list_array(to_struct_array(start=starts, end=ends), bounds),
    )
