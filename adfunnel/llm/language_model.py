"""Score documents by code length under a context-tree weighting model trained on the same corpus.

The first pass counts byte n-grams and words, pre-aggregating within each task. The counts become a distributed table
of log probabilities that grows with the corpus. The second pass scores the texts without shuffling them: a bounded
number of the most frequent entries are broadcast, and the rest are resolved by an exact join. This keeps hot keys out
of the join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from adfunnel.llm.arrays import sizes_to_bounds, concat_ranges, reduce_segments
from adfunnel.llm.batches import (
    to_list_array,
    map_texts,
    to_struct_array,
    text_batches,
    text_bytes,
)
from adfunnel.llm.context_tree import MAX_DEPTH, gram_log_probabilities
from adfunnel.llm.frames import staged, with_struct_fields
from adfunnel.llm.words import LOWER_CASE, Words, read_bytes

# N-grams and tokens share one table: n-grams are keyed by their bytes, and tokens by a negative hash.
_SIGN_BIT = np.uint64(1 << 63)
_END_TOKEN = -1
# End-of-text marker, also used to pad the initial context. This byte never occurs in UTF-8.
_END_BYTE = b"\xff"
_COUNT_BATCH_BYTES = 4 << 20
_SUMS_SCHEMA = "struct<size: long, known: long, log10: double, unlisted: array<long>>"


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, broadcast_keys: int = 1 << 20
) -> DataFrame:
    """Train on rows that are not `held_out`, then score every row's full `text` with A-Z lowercased.

    Only `doc_id`, `held_out` and these columns are returned:

    - `score`: log10 probability of the text's bytes and end marker, each conditioned on the previous `depth` bytes.
    - `bits_per_byte`: the score as a code length, counting the end marker as a byte.
    - `base_score`: baseline log10 probability under a unigram model with add-one smoothing. Tokens are the words split
      on ASCII whitespace, plus an end token.
    - `n_tokens`, `n_known`: the number of tokens in the text, and how many of them were seen in training.
    - `train_tokens`: the total number of training tokens.

    A null text is treated as empty and has only the end marker. Rows are scored independently, so null ids need no
    special handling, and each duplicate row is counted and returned. A null `held_out` is treated as true. Without
    training data, each byte costs 8 bits. `broadcast_keys` limits the broadcast size and does not affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    texts = docs.select(
        "doc_id", "text", coalesce(held_out, lit(True)).alias("held_out")
    )
    counts = _count_keys(texts, depth)
    tokens = counts.where(col("key") < 0)
    grams = counts.where(col("key") >= 0)
    train_tokens, vocab_size = tokens.select(
        zeroifnull(F.sum("n")), count_if(col("n") > 0)
    ).first()
    tokens = tokens.withColumn(
        "log10", log10((col("n") + 1) / (train_tokens + vocab_size + 1))
    )
    gram_log_probs = gram_log_probabilities(
        grams.select(col("key").alias("gram"), "n"), depth
    ).toDF("key", "log10")
    model = tokens.unionByName(grams.join(gram_log_probs, "key"))
    model = staged(model.select("key", "uses", "log10", (col("n") > 0).alias("known")))

    sums = _sum_over_texts(texts, model, depth, broadcast_keys)
    return sums.select(
        "doc_id",
        "held_out",
        col("tokens.size").alias("n_tokens"),
        col("tokens.known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("tokens.log10").alias("base_score"),
        col("grams.log10").alias("score"),
        (-col("grams.log10") / math.log10(2) / col("grams.size")).alias(
            "bits_per_byte"
        ),
    )


def _token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, LOWER_CASE)
    keys = (words.hashes() | _SIGN_BIT).view(np.int64)
    return np.insert(keys, words.bounds[1:], _END_TOKEN), sizes_to_bounds(
        words.counts + 1
    )


def _gram_keys(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    padded = b"".join(_END_BYTE * depth + text.lower() + _END_BYTE for text in texts)
    sizes = np.array([len(text) + 1 for text in texts])
    starts = concat_ranges(sizes_to_bounds(sizes + depth)[:-1], sizes)
    return read_bytes(
        np.frombuffer(padded + bytes(7), np.uint8), starts, depth + 1
    ).view(np.int64), sizes_to_bounds(sizes)


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count occurrences of each `key` in all texts (`uses`) and in the training texts (`n`)."""
    rows = texts.select(text_bytes().alias("text"), "held_out")
    partial_counts = rows.mapInArrow(
        partial(_count_batches, depth), "key long, uses long, n long"
    )
    return staged(
        partial_counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("n").alias("n")
        )
    )


def _count_batches(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask, weight in ((batch["held_out"], 0), (pc.invert(batch["held_out"]), 1)):
            for (texts,) in text_batches(
                batch["text"].filter(mask), limit=_COUNT_BATCH_BYTES
            ):
                for keys, _ in (_token_keys(texts), _gram_keys(texts, depth)):
                    unique_keys, counts = np.unique(keys, return_counts=True)
                    yield pa.record_batch(
                        [unique_keys, counts, counts * weight], ["key", "uses", "n"]
                    )


def _most_frequent_entries(model: DataFrame, limit: int) -> pd.DataFrame:
    """Collect up to `limit` of the most frequent entries, indexed by `key`, taking only whole log2(`uses`) buckets."""
    bucket = floor(log2("uses")).alias("power")
    histogram = (
        model.groupBy(bucket).count().toPandas().sort_values("power", ascending=False)
    )
    top_buckets = histogram["power"][histogram["count"].cumsum() <= limit]
    return (
        model.where(bucket.isin(top_buckets.tolist()))
        .drop("uses")
        .toArrow()
        .to_pandas()
        .set_index("key")
    )


def _sum_over_texts(
    texts: DataFrame, model: DataFrame, depth: int, broadcast_keys: int
) -> DataFrame:
    """Replace `text` with `tokens` and `grams` structs, each holding the `size`, `known` and `log10` totals."""
    broadcast_entries = texts.sparkSession.sparkContext.broadcast(
        _most_frequent_entries(model, broadcast_keys)
    )
    partial_sums = map_texts(
        partial(_sum_broadcast_entries, broadcast_entries, depth),
        f"struct<tokens: {_SUMS_SCHEMA}, grams: {_SUMS_SCHEMA}>",
    )
    sums = staged(
        with_struct_fields(texts, partial_sums)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )

    missing_keys = sums.select(
        "row", explode(concat("tokens.unlisted", "grams.unlisted")).alias("key")
    )
    filters = {"tokens": col("key") < 0, "grams": col("key") >= 0}
    metrics = {"known": col("known").cast("long"), "log10": col("log10")}
    aggs = [
        F.sum(when(filters[kind], metrics[name])).alias(f"{kind}_{name}")
        for kind in filters
        for name in metrics
    ]
    joined = sums.join(
        missing_keys.join(model, "key").groupBy("row").agg(*aggs), "row", "left"
    )

    def merge_sums(kind: str) -> Column:
        totals = [
            (col(kind)[name] + zeroifnull(f"{kind}_{name}")).alias(name)
            for name in metrics
        ]
        return struct(col(kind)["size"].alias("size"), *totals)

    return joined.withColumns({kind: merge_sums(kind) for kind in filters})


def _sum_broadcast_entries(
    listed: Broadcast, depth: int, texts: list[bytes]
) -> pa.Array:
    entries = listed.value

    def sum_entries(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
        indices = entries.index.get_indexer(keys)
        missing = np.flatnonzero(indices < 0)
        missing_bounds = np.searchsorted(missing, bounds)
        indices = np.delete(indices, missing)
        totals = {
            name: reduce_segments(
                np.add, entries[name].to_numpy()[indices], bounds - missing_bounds
            )
            for name in ("known", "log10")
        }
        return to_struct_array(
            size=np.diff(bounds),
            **totals,
            unlisted=to_list_array(keys[missing], missing_bounds),
        )

    return to_struct_array(
        tokens=sum_entries(*_token_keys(texts)),
        grams=sum_entries(*_gram_keys(texts, depth)),
    )
