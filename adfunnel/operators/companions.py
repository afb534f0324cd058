"""Exact top-k item co-occurrence for baskets of any size.

Pair generation is quadratic, so it is limited to narrow baskets of bounded size. Membership in wide baskets is encoded
as one bitmap per item. Identical bitmaps are deduplicated, tiles of bitmaps are compared within tasks, and each task
emits only the top matches per bitmap. These matches and the narrow-basket pairs contain each item's true top k.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from adfunnel.operators.keyed import join_lookup, top_per_key
from adfunnel.operators.sequences import Sequences, rank_by_size
from adfunnel.scratch import materialize_as_table

NARROW_BASKET_SIZE = 128
TILE_SIZE = 2048

_STRETCH_GROWTH = 8


def top_cooccurring_items(
    memberships: DataFrame,
    top_k: int,
    narrow_size: int = NARROW_BASKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the `top_k` co-occurring items per item, given distinct (`basket`, `item`) rows.

    Item ids must be numeric; ties go to the smaller id. The output has `item`, `companion`, `shared` (co-occurrence
    count) and `place` (rank). `narrow_size` and `tile_size` affect only performance.
    """
    sizes = memberships.groupBy("basket").agg(count("*").alias("size"))
    wide = materialize_as_table(
        rank_by_size(sizes.where(col("size") > narrow_size), "basket", "size", "number")
    )
    # Encode each item's wide baskets as a sparse bitmap, one row per 64-bit word.
    words = memberships.join(wide, "basket").groupBy(
        "item", shiftright("number", 6).alias("word")
    )
    bitmaps = materialize_as_table(
        words.agg(bit_or(expr("shiftleft(1L, int(number % 64))")).alias("bits"))
    )
    narrow_pairs = _add_wide_basket_counts(
        _cooccurrence_pairs(memberships.join(wide, "basket", "left_anti")), bitmaps
    )
    # If a pair appears on both sides of the union, `narrow_pairs` has its full count.
    pairs = narrow_pairs.union(_top_pairs_in_wide_baskets(bitmaps, top_k, tile_size))
    return _top_pairs_per_item(
        pairs.groupBy("item", "companion").agg(F.max("shared").alias("shared")), top_k
    )


def _top_pairs_per_item(pairs: DataFrame, top_k: int) -> DataFrame:
    return top_per_key(pairs, ["item"], [desc("shared"), "companion"], top_k)


def _cooccurrence_pairs(memberships: DataFrame) -> DataFrame:
    return (
        memberships.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .select(explode("items").alias("item"), "items")
        .select("item", explode("items").alias("companion"))
        .where(col("item") != col("companion"))
        .groupBy("item", "companion")
        .agg(count("*").alias("shared"))
    )


def _add_wide_basket_counts(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add wide-basket co-occurrences to each pair's `shared` count, joining the shorter of its bitmaps first."""
    word_counts = bitmaps.groupBy("item").count()
    for side in ("item", "companion"):
        pairs = join_lookup(pairs, word_counts.toDF(side, f"{side}_words"), [side])
    sides = [
        struct(col(f"{side}_words").alias("words"), col(side).alias("id"))
        for side in ("item", "companion")
    ]
    intersection_size = zeroifnull(
        F.sum(bit_count(col("bits").bitwiseAND(col("other_bits"))))
    )
    return (
        pairs.withColumns(
            {"shorter": least(*sides)["id"], "longer": greatest(*sides)["id"]}
        )
        .join(bitmaps.toDF("shorter", "word", "bits"), "shorter", "left")
        .join(bitmaps.toDF("longer", "word", "other_bits"), ["longer", "word"], "left")
        .groupBy("item", "companion")
        .agg((F.max("shared") + intersection_size).alias("shared"))
    )


def _top_pairs_in_wide_baskets(
    bitmaps: DataFrame, top_k: int, tile_size: int
) -> DataFrame:
    """Return each item's top co-occurring items, counting only wide baskets.

    Among items with identical bitmaps, the first is the query for the whole group and only the first `top_k` + 1 are
    candidates. Candidates are scanned in item order, in exponentially growing batches of tiles. A query stops early
    once it has enough matches that share all of its baskets.
    """
    # Fetch one extra match because each query also matches itself.
    limit = top_k + 1
    fingerprint = struct(
        *(
            bit_xor(xxhash64(lit(seed), "word", "bits")).alias(f"h{seed}")
            for seed in (0, 1)
        )
    )
    items = bitmaps.groupBy("item").agg(
        fingerprint.alias("bitmap"), F.sum(bit_count("bits")).alias("baskets")
    )
    by_item = Sequences([], ["item"], floor(col("item") / 65_536))
    candidates = by_item.with_position(
        top_per_key(items, ["bitmap"], ["item"], limit), "position"
    )
    candidates = materialize_as_table(
        candidates.withColumn("tile", ceil(col("position") / tile_size))
    )
    queries = candidates.where(col("place") == 1)
    (num_tiles,) = candidates.select(zeroifnull(F.max("tile"))).first()

    top_pairs = bitmaps.selectExpr(
        "item", "item AS companion", "bits AS shared", "0 AS place"
    ).limit(0)
    scanned = 0
    while scanned < num_tiles:
        end = max(scanned, 1) * _STRETCH_GROWTH
        thresholds = top_pairs.where(col("place") == limit).select(
            "item", col("shared").alias("baskets")
        )
        pending = queries.join(thresholds, ["item", "baskets"], "left_anti")
        hits = _search_tiles(
            pending,
            candidates.where(col("tile").between(scanned + 1, end)),
            bitmaps,
            limit,
        )
        top_pairs = materialize_as_table(
            _top_pairs_per_item(top_pairs.drop("place").union(hits), limit)
        )
        scanned = end

    hits_by_bitmap = queries.join(top_pairs, "item").select(
        "bitmap", "companion", "shared"
    )
    pairs = join_lookup(items, hits_by_bitmap, ["bitmap"], "inner").select(
        "item", "companion", "shared"
    )
    return pairs.where(col("item") != col("companion"))


def _search_tiles(
    queries: DataFrame, candidates: DataFrame, bitmaps: DataFrame, top_k: int
) -> DataFrame:
    """Return each query's `top_k` candidates within every pair of tiles that share a bitmap word index."""

    def compare_tiles(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        (left_ids, rows), (right_ids, columns) = (
            np.unique(pdf["item"], return_inverse=True) for pdf in (left, right)
        )
        left_bits, right_bits = (
            pdf["bits"].to_numpy().view(np.uint64) for pdf in (left, right)
        )
        counts = np.zeros((len(left_ids), len(right_ids)), np.int64)
        right_indices = right.groupby("word").indices
        for word, l_idx in left.groupby("word").indices.items():
            r_idx = right_indices[word]
            counts[np.ix_(rows[l_idx], columns[r_idx])] += np.bitwise_count(
                left_bits[l_idx, None] & right_bits[r_idx]
            )
        top_indices = np.argsort(-counts, axis=1, kind="stable")[:, :top_k]
        row, rank = np.nonzero(np.take_along_axis(counts, top_indices, axis=1))
        column = top_indices[row, rank]
        return pd.DataFrame(
            {
                "item": left_ids[row],
                "companion": right_ids[column],
                "shared": counts[row, column],
            }
        )

    def replicate_to_tile_pairs(
        df: DataFrame, tile_col: str, other_df: DataFrame, other_tile_col: str
    ) -> DataFrame:
        other_words = (
            other_df.join(bitmaps, "item")
            .select("word", col("tile").alias(other_tile_col))
            .distinct()
        )
        words = df.join(bitmaps, "item").select(
            "item", "word", "bits", col("tile").alias(tile_col)
        )
        return materialize_as_table(join_lookup(words, other_words, ["word"], "inner"))

    query_groups = replicate_to_tile_pairs(
        queries, "mine", candidates, "theirs"
    ).groupBy("mine", "theirs")
    candidate_groups = replicate_to_tile_pairs(
        candidates, "theirs", queries, "mine"
    ).groupBy("mine", "theirs")
    item_type = bitmaps.schema["item"].dataType.simpleString()
    return query_groups.cogroup(candidate_groups).applyInPandas(
        compare_tiles, f"item {item_type}, companion {item_type}, shared long"
    )
