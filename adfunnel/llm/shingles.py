"""Build hashed word shingle sets and prune most of them before a similarity join, with no false negatives."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from adfunnel.llm.arrays import sizes_to_bounds, distinct_in_segments, concat_ranges
from adfunnel.llm.batches import to_list_array, map_texts, to_struct_array
from adfunnel.llm.frames import staged, with_struct_fields
from adfunnel.llm.words import LOWER_CASE, Words, ngram_hashes

_SHINGLE_SET_SCHEMA = "struct<size: long, fingerprint: struct<high: long, low: long>, shingles: array<long>>"
_RESIDUES = 1024


def shingle_sets(texts: DataFrame, shingle_words: int, share: float = 1.0) -> DataFrame:
    """Replace `text` with its shingle set's `size`, 128-bit `fingerprint`, and `shingles` hash-sampled at rate `share`."""
    return with_struct_fields(
        texts,
        map_texts(partial(_shingle_batch, shingle_words, share), _SHINGLE_SET_SCHEMA),
    ).drop("text")


def linkable_sets(
    texts: DataFrame, doc_sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that may reach `threshold` with another: `set_id`, `fingerprint`, `size` and `shingles`.

    `texts` is the output of `keyed_texts`, and `doc_sets` is its `shingle_sets`. A set cannot match if more than
    `1 - threshold` of its shingles are unique to it. Counting over twice that fraction of the hash range is enough to
    prune most sets with a much smaller shuffle. The remaining sets are returned with all their shingles.
    """
    sampled_sets = shingle_sets(texts, shingle_words, share=2 * float(1 - threshold))
    postings = sampled_sets.select(
        "fingerprint.*", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        struct(F.min("high").alias("high"), F.min("low").alias("low")).alias(
            "fingerprint"
        ),
        (F.min("high") == F.max("high")).alias("private"),
    )
    unique_counts = (
        shingle_stats.filter("private")
        .groupBy("fingerprint")
        .agg(count("*").alias("n_private"))
    )
    distinct_sets = (
        doc_sets.filter(col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(F.min("document").alias("document"))
    )
    max_overlap = col("size") - coalesce("n_private", lit(0))
    is_candidate = (
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    )
    representatives = staged(
        distinct_sets.join(unique_counts, "fingerprint", "left")
        .filter(is_candidate)
        .select("document")
    )
    full_sets = shingle_sets(
        texts.join(representatives, "document", "left_semi"), shingle_words
    )
    candidates = full_sets.select("fingerprint", "size", "shingles").dropDuplicates(
        ["fingerprint"]
    )
    return staged(candidates.withColumn("set_id", monotonically_increasing_id()))


def _shingle_batch(shingle_words: int, share: float, texts: list[bytes]) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    # Zero-pad each text so that a non-empty text shorter than `shingle_words` still produces one shingle.
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 0
    )
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(
        sizes_to_bounds(words.counts + shingle_words - 1)[:-1], counts
    )
    hashes = ngram_hashes(padded, shingle_words)[starts].view(np.int64)
    shingles, _, bounds = distinct_in_segments(hashes, sizes_to_bounds(counts))
    digests = b"".join(
        xxhash.xxh3_128_digest(text_shingles)
        for text_shingles in np.split(shingles, bounds[1:-1])
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    sampled_indices = np.flatnonzero(shingles & (_RESIDUES - 1) < share * _RESIDUES)
    return to_struct_array(
        size=np.diff(bounds),
        fingerprint=to_struct_array(high=high, low=low),
        shingles=to_list_array(
            shingles[sampled_indices], np.searchsorted(sampled_indices, bounds)
        ),
    )
