"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions.

A token budget is allocated top-down over a hierarchy, such as domain, language and source. Each node splits its budget
among its children by weight. Budget beyond a child's capacity is redistributed to its siblings, and passes to the
parent's siblings only once the parent is exhausted. Each leaf then orders its documents by a seeded hash per epoch and
selects them until its budget is met.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from adfunnel.llm.frames import temp_column_name, staged
from adfunnel.llm.words import WORD_PATTERN
from adfunnel.operators.keyed import grand_total, join_lookup


def _lookup_or_default(
    key: Column, values: Mapping[str, str | float], default: str | float
) -> Column:
    if not values:
        return lit(default)
    lookup_map = create_map(*map(lit, chain.from_iterable(values.items())))
    return coalesce(try_element_at(lookup_map, key), lit(default))


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy. Nodes are the values of `column`, including null, or the names in `groups` if set,
    with unmapped values assigned to `rest`. Weights are relative to siblings, and a weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, Sequence[str]] | None = None
    rest: str = "other"

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf
            for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def node(self) -> Column:
        value = col(self.column).cast("string")
        if self.groups is None:
            return value
        return _lookup_or_default(
            value,
            {member: name for name, group in self.groups.items() for member in group},
            self.rest,
        )

    def weight(self, node: Column) -> Column:
        return _lookup_or_default(node, self.weights, self.default_weight).cast(
            "double"
        )


@dataclass(frozen=True)
class MixRecipe:
    """Settings for a mix of `total_tokens` tokens, or `corpus_share` times the corpus size if that is unset.

    Each document is used at most `max_epochs` times. Token counts come from `token_column` if set, and otherwise from
    splitting `text` on ASCII whitespace.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    token_column: str | None = None

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.corpus_share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )

    def path(self) -> Column:
        return array(*(level.node() for level in self.levels))

    def tokens(self) -> Column:
        count = (
            col(self.token_column)
            if self.token_column
            else regexp_count("text", lit(WORD_PATTERN))
        )
        return greatest(count, lit(0)).cast("long")


def mix_sources(docs: DataFrame, recipe: MixRecipe, column: str = "epoch") -> DataFrame:
    """Return one row per sampled document and epoch, adding or overwriting `column` with the zero-based epoch.

    Documents are never truncated, so a leaf can exceed its budget by less than one document. Sampling depends on
    `doc_id`, `text` and the seed, not on partitioning. Rows with the same `doc_id` and `text` are kept or dropped
    together, even if the id is null. Null and empty texts have no tokens and are included if they sort before the
    cutoff; a leaf with only such texts yields no rows. A budget above the total capacity selects everything for every
    epoch.
    """
    content_hash = xxhash64("doc_id", "text")
    doc_sizes = staged(
        docs.select(
            recipe.path().alias("path"),
            content_hash.alias("content"),
            recipe.tokens().alias("tokens"),
        )
    )
    leaves = _leaf_budgets(doc_sizes, recipe).filter(col("budget") > 0)
    leaves = staged(
        leaves.withColumns(
            {"epochs": expr("budget div supply"), "rest": expr("budget % supply")}
        )
    )
    cutoffs = leaves.join(
        _sampling_cutoffs(doc_sizes, leaves, recipe.seed), "path", "left"
    )

    temp_column = temp_column_name()
    leaf = col(temp_column)
    cutoffs = staged(
        cutoffs.select(struct("path", "epochs", "last_draw").alias(temp_column))
    )
    joined = docs.join(cutoffs, recipe.path() == leaf.path)
    n_copies = leaf.epochs + when(
        _sampling_key(recipe.seed, leaf.epochs, content_hash) <= leaf.last_draw, 1
    ).otherwise(0)
    epochs = when(n_copies > 0, sequence(lit(0), n_copies.cast("int") - 1))
    return joined.withColumn(column, explode(epochs)).drop(temp_column)


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the per-leaf plan for `mix_sources`: `path`, `documents`, available tokens (`supply`) and `budget`."""
    return _leaf_budgets(
        docs.select(recipe.path().alias("path"), recipe.tokens().alias("tokens")),
        recipe,
    )


def _leaf_budgets(doc_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    leaves = staged(
        doc_sizes.groupBy("path").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("supply")
        )
    )
    weight_filters = [
        level.weight(col("path")[depth]) > 0
        for depth, level in enumerate(recipe.levels)
    ]
    eligible_leaves = leaves.filter(reduce(and_, weight_filters))
    default_budget = grand_total(leaves, F.sum("supply")) * recipe.corpus_share
    budgets = None
    for depth, level in enumerate(recipe.levels):
        capacity = (F.sum("supply") * recipe.max_epochs).alias("capacity")
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(capacity)
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight(col("path")[depth]),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn(
                "offered",
                (
                    default_budget
                    if recipe.total_tokens is None
                    else lit(recipe.total_tokens)
                ),
            )
        else:
            nodes = nodes.join(budgets.toDF("parent", "offered"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path", "left").withColumn(
        "budget", zeroifnull(F.round("budget")).cast("long")
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: siblings get the same tokens per unit of weight, capped at their capacity.

    Siblings are sorted by capacity / weight. Each one's candidate rate assumes that only the preceding siblings are
    saturated. The final rate is the maximum of these candidates.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(
        col("capacity") / col("weight"), "path"
    ).rowsBetween(Window.unboundedPreceding, 0)
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    desc_window = parent_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rates = nodes.withColumn(
        "rate", (col("offered") - preceding_capacity) / remaining_weight
    )
    return rates.select(
        "path",
        least("capacity", F.max("rate").over(parent_window) * col("weight")).alias(
            "budget"
        ),
    )


def _sampling_key(seed: int, epoch: Column, content_hash: Column) -> Column:
    """Return the seeded hash that orders documents within an epoch."""
    return xxhash64(lit(seed), epoch, content_hash)


def _sampling_cutoffs(doc_sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Find the largest sampling key to include (`last_draw`) for each leaf with a partial epoch.

    To avoid a full sort, the keys of a leaf's n documents are bucketed into about sqrt(n) ranges. A cumulative sum over
    the ranges finds the one where the budget is reached, and a cumulative sum within that range finds the document.
    """
    candidates = doc_sizes.join(leaves.filter(col("rest") > 0), "path")
    candidates = candidates.withColumn(
        "draw", _sampling_key(seed, col("epochs"), col("content"))
    )
    shift_bits = (63 - floor(log2("documents") / 2)).cast("int")
    candidates = candidates.withColumn(
        "range", call_function("shiftright", col("draw"), shift_bits)
    )
    cutoff_range = _find_budget_cutoff(candidates, "range")
    docs_in_range = join_lookup(
        candidates.drop("rest"), cutoff_range, ["path", "range"], "inner"
    )
    return _find_budget_cutoff(docs_in_range, "draw").select(
        "path", col("draw").alias("last_draw")
    )


def _find_budget_cutoff(df: DataFrame, sort_key: str) -> DataFrame:
    """For each `path`, find the `sort_key` value at which cumulative `tokens` reach the budget `rest`.

    The returned `rest` is the budget remaining just before that value.
    """
    totals = df.groupBy("path", "rest", sort_key).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(sort_key)
    ) - col("tokens")
    totals = totals.withColumn("rest", col("rest") - preceding_tokens)
    return totals.filter(col("rest").between(1, col("tokens"))).select(
        "path", sort_key, "rest"
    )
