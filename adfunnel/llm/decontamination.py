"""Benchmark contamination detection using suffix arrays built over the training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. The benchmark is broadcast in blocks of bounded size, with one pass over the
documents per block. With a single block, nothing is shuffled or materialized. Additional blocks materialize only their
matches, which are attached to the documents in one join.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from adfunnel.llm.arrays import bounded_slices, sizes_to_bounds, concat_ranges
from adfunnel.llm.batches import to_list_array, map_texts, to_struct_array, text_bytes
from adfunnel.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    keyed_texts,
    temp_column_name,
    staged,
    with_struct_fields,
)
from adfunnel.llm.suffix_array import (
    STOP,
    find_ranges,
    match_lengths,
    build_suffix_array,
)
from adfunnel.llm.words import ALPHANUMERIC, Words

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_FINDINGS_SCHEMA = f"struct<n_words: long, matches: {_MATCHES_SCHEMA}>"
_ITEM_BINS = 1 << 16
_OCCURRENCE_BATCH_SIZE = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the passages it shares with `benchmark` (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A passage matches if it has at
    least `window` words or is an entire item. The following columns are added, replacing any with the same name:

    - `matches`: each maximal match as `start`, `length`, `item_id` and `item_start`, with offsets and length in words.
    - `n_words`, `n_hit` (words covered by any match), `longest_match`, and `contaminated` (whether there is a match).
    - `item_ids`: the distinct ids of the matching items, sorted as strings.

    Null and empty texts have no words, in either input; long texts are not truncated. Rows are processed independently,
    so duplicate rows and null ids are handled like any other. An item with a null id counts as contamination but is
    omitted from `item_ids`. An empty benchmark produces no matches. The two byte limits affect only memory and cost.
    """
    findings_col = temp_column_name()
    matches = col("matches")
    annotated = _search_benchmark(
        docs, findings_col, benchmark, window, shard_bytes, block_bytes
    )
    annotated = with_struct_fields(annotated, col(findings_col)).drop(findings_col)
    return annotated.withColumns(
        {
            "n_hit": _count_covered_words(matches),
            "longest_match": coalesce(array_max(matches["length"]), lit(0)),
            "item_ids": sort_array(array_distinct(array_compact(matches["item_id"]))),
            "contaminated": F.size(matches) > 0,
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, leaving the remaining rows unchanged."""
    findings_col = temp_column_name()
    annotated = _search_benchmark(
        docs, findings_col, benchmark, window, shard_bytes, block_bytes
    )
    return annotated.filter(F.size(col(findings_col)["matches"]) == 0).drop(
        findings_col
    )


def _search_benchmark(
    docs: DataFrame,
    findings_col: str,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add the struct column `findings_col`, holding `n_words` and the sorted `matches` from all benchmark blocks."""
    if window < 1:
        raise ValueError("window must be at least 1")
    broadcast = docs.sparkSession.sparkContext.broadcast
    blocks = (
        broadcast(_build_benchmark_suffixes(items, window))
        for items in _benchmark_blocks(benchmark, block_bytes)
    )
    first_block = next(blocks)
    extra_matches_col = temp_column_name()
    matches = col(findings_col)["matches"]
    if extra_matches := [
        _materialize_matches(docs, block, shard_bytes) for block in blocks
    ]:
        by_row_key = reduce(DataFrame.union, extra_matches).groupBy(ROW_KEY)
        docs = join_on_row_key(
            docs,
            staged(
                by_row_key.agg(
                    flatten(collect_list("matches")).alias(extra_matches_col)
                )
            ),
            "left",
        )
        matches = concat(matches, coalesce(extra_matches_col, array()))
    annotated = docs.withColumn(findings_col, _block_findings(first_block, shard_bytes))
    return annotated.withColumn(
        findings_col, col(findings_col).withField("matches", sort_array(matches))
    ).drop(extra_matches_col)


def _block_findings(block: Broadcast, shard_bytes: int) -> Column:
    return map_texts(partial(_search_shard, block), _FINDINGS_SCHEMA, limit=shard_bytes)


def _materialize_matches(
    docs: DataFrame, block: Broadcast, shard_bytes: int
) -> DataFrame:
    """Materialize one block's non-empty `matches`, deduplicated by row key, then destroy the block's broadcast."""
    annotated = keyed_texts(docs).select(
        *ROW_KEY, _block_findings(block, shard_bytes)["matches"].alias("matches")
    )
    materialized = staged(
        annotated.filter(F.size("matches") > 0).dropDuplicates(ROW_KEY)
    )
    block.destroy()
    return materialized


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items as one or more Arrow tables.

    Items are hashed into bins. Bin sizes are computed first, then bins are collected about `block_bytes` at a time.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    items = items.withColumn("bin", pmod(xxhash64("item_id", "text"), lit(_ITEM_BINS)))
    bin_sizes = np.zeros(_ITEM_BINS, np.int64)
    for bin_id, size in items.groupBy("bin").agg(F.sum(length("text") + 1)).collect():
        bin_sizes[bin_id] = size
    for bins in bounded_slices(bin_sizes, block_bytes):
        yield items.filter(col("bin").between(bins.start, bins.stop - 1)).toArrow()


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 1-based `vocabulary` ids and per-text bounds. `STOP` replaces unknown words and terminates each text."""
    ids = pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(ids, words.bounds[1:], STOP), sizes_to_bounds(words.counts + 1)


def _build_benchmark_suffixes(items: pa.Table, window: int) -> dict:
    """Encode a block of items as symbols, and list each suffix long enough to match with its minimum match length."""
    words = Words(items["text"].to_pylist(), ALPHANUMERIC)
    vocabulary = words.spellings().unique()
    symbols, bounds = _encode_words(words, vocabulary)
    min_lengths = np.clip(words.counts, 1, window)
    suffix_counts = words.counts - min_lengths + 1
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "vocabulary": vocabulary,
        "symbols": symbols,
        "bounds": bounds,
        "starts": concat_ranges(bounds[:-1], suffix_counts),
        "needed": np.repeat(min_lengths, suffix_counts),
    }


def _search_shard(block: Broadcast, texts: list[bytes]) -> pa.Array:
    benchmark = block.value
    words = Words(texts, ALPHANUMERIC)
    symbols, bounds = _encode_words(words, benchmark["vocabulary"])
    shard_pos, block_pos = _match_starts(symbols, benchmark)
    doc_idx = np.searchsorted(bounds, shard_pos, "right") - 1
    item_idx = np.searchsorted(benchmark["bounds"], block_pos, "right") - 1
    matches = to_struct_array(
        start=shard_pos - bounds[doc_idx],
        length=match_lengths(symbols, shard_pos, benchmark["symbols"], block_pos),
        item_id=benchmark["item_ids"].take(item_idx),
        item_start=block_pos - benchmark["bounds"][item_idx],
    )
    return to_struct_array(
        n_words=words.counts,
        matches=to_list_array(matches, np.searchsorted(shard_pos, bounds)),
    )


def _match_starts(symbols: np.ndarray, benchmark: dict) -> np.ndarray:
    """Return each match's start position in the shard and in the benchmark block, sorted by shard position."""
    suffix_array = build_suffix_array(symbols)
    low, high = find_ranges(
        symbols,
        suffix_array,
        benchmark["symbols"],
        benchmark["starts"],
        benchmark["needed"],
    )
    counts = high - low
    pairs = [np.zeros((2, 0), np.int64)]
    for batch in bounded_slices(counts, _OCCURRENCE_BATCH_SIZE):
        shard_pos = suffix_array[concat_ranges(low[batch], counts[batch])]
        block_pos = np.repeat(benchmark["starts"][batch], counts[batch])
        is_continuation = (
            symbols[shard_pos - 1] == benchmark["symbols"][block_pos - 1]
        ) & (symbols[shard_pos - 1] != STOP)
        pairs.append(np.stack([shard_pos, block_pos])[:, ~is_continuation])
    pairs = np.concatenate(pairs, axis=1)
    return pairs[:, np.argsort(pairs[0])]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        size = acc["size"] + end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), size.alias("size"))

    initial = struct(
        lit(0).cast("long").alias("end"), lit(0).cast("long").alias("size")
    )
    return aggregate(matches, initial, merge_match, lambda acc: acc["size"])
