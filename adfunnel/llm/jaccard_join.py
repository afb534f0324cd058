"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

When shingles are sorted by ascending frequency, two similar sets must share a shingle within short prefixes. If both
prefixes are extended by `matches - 1`, they must share `matches` shingles. Each set uses the match count that
minimizes its estimated probe and verification cost.

Three optimizations keep large groups cheap. Identical sets are deduplicated. Each set is first compared with its most
typical neighbour (its hub), and sets linked to the same hub are not compared with each other. Finally, probes join
against buckets of equivalent index entries, which are expanded only after passing the length and position filters.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from adfunnel.llm.frames import ROW_KEY, join_on_row_key, keyed_texts, staged
from adfunnel.llm.shingles import linkable_sets, shingle_sets
from adfunnel.operators.components import connected_components
from adfunnel.operators.keyed import join_lookup

# Joining and counting one index entry costs about as much as comparing this many shingles.
_SHINGLES_PER_ENTRY = 8
_ALL_SETS = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least `threshold`.
    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A text shorter than
    `shingle_words` forms a single shingle. A null or wordless text has no shingles and never matches. Long texts are
    not truncated. `max_matches` limits prefix extension and affects only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.max_matches < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` in its connected component.

    Only `doc_id` and `text` are read. Duplicate rows are preserved, and sharing an id does not by itself link rows.
    Rows with a null id are matched normally, but a group with only null ids gets a null `component_id`.
    """
    members = _grouped_members(docs, similarity)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(members, component_ids, ["group"]).select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) from each of the `similarity_groups`, unchanged.

    Ties between rows with the same `doc_id` and `text` are broken arbitrarily.
    """
    members = _grouped_members(docs, similarity)
    rows = members.groupBy("group", *ROW_KEY).agg(F.count("*").alias("copies"))
    min_keys = rows.groupBy("group").agg(F.min(struct(*ROW_KEY)).alias("first"))
    rows = join_lookup(rows, min_keys, ["group"]).withColumn(
        "stays", struct(*ROW_KEY) == col("first")
    )
    duplicate_keys = staged(
        rows.filter(~col("stays") | (col("copies") > 1)).select(*ROW_KEY, "stays")
    )
    unique_docs = join_on_row_key(docs, duplicate_keys.select(ROW_KEY), "left_anti")
    exact_duplicates = join_on_row_key(
        docs, staged(duplicate_keys.filter("stays").select(ROW_KEY)), "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest `doc_id`. Pairs have `left_id`, the larger `right_id`, and `jaccard`. The
    mapping has each row's `doc_id` and `representative_id`. The pair count is quadratic in the size of a
    near-duplicate group; `similarity_groups` finds the groups without enumerating all pairs.
    """
    members, sets = _members_and_sets(docs, similarity)
    members = members.withColumn("group", _exact_duplicate_key())
    representatives = staged(
        members.groupBy("group", "fingerprint").agg(
            F.min("doc_id").alias("representative_id")
        )
    )
    prefixes = _prefixes(sets, similarity).withColumn("hub", col("set_id"))
    edges = _verified(_candidate_pairs(prefixes, similarity), sets, similarity)
    set_representatives = sets.join(representatives, "fingerprint").select(
        "set_id", "representative_id"
    )
    for join_key, alias in (("set_id", "one"), ("other_id", "other")):
        edges = join_lookup(
            edges, set_representatives.toDF(join_key, alias), [join_key], "inner"
        )
    ids = array_sort(array("one", "other"))
    pairs = edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")
    return pairs, join_lookup(members, representatives, ["group"]).select(
        "doc_id", "representative_id"
    )


def _members_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    texts = keyed_texts(docs)
    members = staged(
        shingle_sets(texts, similarity.shingle_words, share=0).drop("shingles")
    )
    return members, linkable_sets(
        texts, members, similarity.shingle_words, similarity.ratio
    )


def _exact_duplicate_key() -> Column:
    """Build a grouping key shared by identical sets. Rows without shingles fall back to their row key."""
    fallback_key = array(*ROW_KEY, lit(0))
    return when(
        col("size") > 0, array("fingerprint.high", "fingerprint.low")
    ).otherwise(fallback_key)


def _grouped_members(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, `doc_id`, `size`, and a `group` that identifies its connected component."""
    members, sets = _members_and_sets(docs, similarity)
    prefixes = _prefixes(sets, similarity)
    hub_edges = _verified(_hub_candidate_pairs(prefixes), sets, similarity)
    hub_edges = staged(hub_edges.select("set_id", col("other_id").alias("hub")))

    def with_hub(df: DataFrame) -> DataFrame:
        return df.join(hub_edges, "set_id", "left").withColumn(
            "hub", coalesce("hub", "set_id")
        )

    edges = _verified(
        _candidate_pairs(staged(with_hub(prefixes)), similarity), sets, similarity
    )
    inter_hub_edges = hub_edges.join(
        hub_edges.select(col("hub").alias("set_id")).distinct(), "set_id", "left_semi"
    )
    components = connected_components(
        edges.select("hub", "other_hub")
        .union(inter_hub_edges)
        .toDF("left", "right")
        .distinct()
    )
    labelled = join_lookup(
        with_hub(sets.select("set_id", "fingerprint")),
        components.toDF("hub", "component"),
        ["hub"],
    )
    labels = labelled.select(
        "fingerprint", array(coalesce("component", "hub")).alias("label")
    )
    grouped = join_lookup(members, labels, ["fingerprint"])
    group = coalesce("label", _exact_duplicate_key())
    return staged(grouped.select(*ROW_KEY, "doc_id", "size", group.alias("group")))


def _ceil_times(count: Column, ratio: Fraction) -> Column:
    return call_function(
        "div", count * ratio.numerator + ratio.denominator - 1, lit(ratio.denominator)
    )


def _prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's `set_id`, `size`, and the longest prefix required by any probe.

    The `n_private` shingles unique to a set sort first. They cannot match, so `prefix` skips them. Sets whose minimum
    prefix contains only such shingles cannot match any other set and are filtered out.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").count().filter(col("count") > 1)
    # Each join task sees about one shingle per set, so partial aggregation before the shuffle would not help.
    shared_postings = join_lookup(postings, shared, ["shingle"], "inner").repartition(
        "set_id"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))
    sorted_sets = shared_postings.groupBy("set_id", "size").agg(
        rarest_first.alias("shared")
    )
    overlap_slack = (
        F.size("shared") - _ceil_times(col("size"), similarity.ratio)
    ).cast("int")
    return staged(
        sorted_sets.filter(overlap_slack >= 0).select(
            "set_id",
            "size",
            (col("size") - F.size("shared")).alias("n_private"),
            F.slice("shared.shingle", 1, overlap_slack + similarity.max_matches).alias(
                "prefix"
            ),
            _typicality(col("shared")).alias("typicality"),
        )
    )


def _typicality(shared: Column) -> Column:
    """Sum per-shingle scores ranging from -1 (rare) to +1 (at least the set's median shingle frequency).

    Within a near-duplicate group of any size, the text that the others derive from scores highest.
    """
    median = shared[shiftright(F.size(shared), 1)]["count"]
    frequency_score = aggregate(
        shared, lit(0.0), lambda acc, x: acc + least(x["count"] / median, lit(1.0))
    )
    return 2 * frequency_score - col("size")


def _hub_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each set with at most one candidate hub: the set most often ranked most typical for its prefix shingles."""
    postings = prefixes.withColumn("shingle", explode("prefix"))
    shingle_hubs = postings.groupBy("shingle").agg(
        F.max(struct("typicality", "set_id"))["set_id"].alias("other_id")
    )
    votes = join_lookup(
        postings.select("set_id", "shingle"), shingle_hubs, ["shingle"], "inner"
    )
    votes = votes.groupBy("set_id", "other_id").count()
    best_hubs = votes.groupBy("set_id").agg(
        F.max(struct("count", "other_id"))["other_id"].alias("other_id")
    )
    return best_hubs.filter(col("set_id") != col("other_id"))


def _candidate_pairs(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return pairs with different hubs and sufficient prefix overlap. The larger set of each pair is the probe."""
    postings = prefixes.select("*", posexplode("prefix").alias("place", "shingle"))
    # Number of shingles from this position to the end of the set, inclusive.
    remaining = (col("size") - col("n_private") - col("place")).alias("remaining")
    entries = postings.select("shingle", "size", remaining, "hub", "set_id")
    match_counts = _count_probed_entries(entries, similarity).select(
        "set_id", _optimal_match_count(prefixes.count(), similarity)
    )
    probes = entries.join(staged(match_counts), "set_id")

    # Join probes to buckets of equivalent entries, then to each matching bucket's hubs, then to the other hubs' sets.
    bucket_keys = ["shingle", "other_size", "other_remaining"]
    hub_keys = [*bucket_keys, "other_hub"]
    index = entries.toDF(*hub_keys, "other_id")
    buckets = join_lookup(
        probes, index.select(bucket_keys).distinct(), ["shingle"], "inner"
    )
    buckets = buckets.filter(_min_prefix_matches(similarity) <= col("matches"))
    hubs = join_lookup(buckets, index.select(hub_keys).distinct(), bucket_keys, "inner")
    is_probe = (col("other_size") < col("size")) | (col("other_hub") < col("hub"))
    hits = join_lookup(
        hubs.filter((col("hub") != col("other_hub")) & is_probe),
        index,
        hub_keys,
        "inner",
    )
    hits = hits.groupBy("set_id", "other_id", "hub", "other_hub", "matches")
    return hits.count().filter(col("count") >= col("matches")).drop("count", "matches")


def _min_prefix_matches(similarity: SimilarityConfig) -> Column:
    """Return the minimum match count that puts a shared shingle in both prefixes; null if the length filter fails."""
    ratio = similarity.ratio
    size = col("size")
    other_size = col("other_size")
    shortfall = _ceil_times(size + other_size, ratio / (1 + ratio)) - least(
        "remaining", "other_remaining"
    )
    return when(other_size.between(_ceil_times(size, ratio), size), shortfall + 1)


def _count_probed_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the index entries of other hubs that each set would probe at match counts 1, 2, ..., as `reached`.

    Sets that probe no entries at match count 1 are dropped. To avoid generating pairs, buckets of equivalent entries
    are counted globally and per hub.
    """
    bucket_keys = ["shingle", "scope", "size", "remaining"]
    scoped = entries.withColumn("scope", explode(array(lit(_ALL_SETS), "hub")))
    buckets = scoped.groupBy(bucket_keys).count()
    bucket_pairs = buckets.drop("count").join(
        buckets.toDF(*bucket_keys[:2], "other_size", "other_remaining", "count"),
        bucket_keys[:2],
    )
    min_matches = _min_prefix_matches(similarity)
    match_counts = range(1, similarity.max_matches + 1)
    counts = [
        F.sum(when(min_matches <= matches, col("count")).otherwise(0)).alias(
            f"n{matches}"
        )
        for matches in match_counts
    ]
    by_bucket = (
        bucket_pairs.filter(min_matches <= similarity.max_matches)
        .groupBy(bucket_keys)
        .agg(*counts)
    )
    sign = when(col("scope") == _ALL_SETS, 1).otherwise(-1)
    probed_counts = array(
        *(F.sum(sign * col(f"n{matches}")) for matches in match_counts)
    ).alias("reached")
    by_set = (
        join_lookup(scoped, by_bucket, bucket_keys, "inner")
        .groupBy("set_id", "size")
        .agg(probed_counts)
    )
    return by_set.filter(col("reached")[0] > 0)


def _optimal_match_count(n_sets: int, similarity: SimilarityConfig) -> Column:
    """Choose the `matches` value that minimizes the cost of probing entries (`reached`) and verifying candidates.

    The candidate estimate assumes entries are randomly distributed across sets and is capped at entries / matches.
    """
    options = []
    for matches in range(1, similarity.max_matches + 1):
        n_entries = col("reached")[matches - 1]
        n_candidates = least(
            n_entries / matches,
            F.pow(n_entries / n_sets, matches) * n_sets / factorial(matches),
        )
        cost = _SHINGLES_PER_ENTRY * n_entries + n_candidates * 2 * col("size")
        option = struct(cost.alias("cost"), lit(matches).alias("matches"))
        options.append(
            when(_ceil_times(col("size"), similarity.ratio) >= matches, option)
        )
    return array_min(array(*options))["matches"].alias("matches")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (`set_id`, `other_id`) pairs whose full sets meet the threshold, and add their `jaccard` similarity."""
    for join_key, alias in (("set_id", "one"), ("other_id", "other")):
        pairs = pairs.join(
            sets.select("set_id", "shingles").toDF(join_key, alias), join_key
        )
    overlap = F.size(array_intersect("one", "other"))
    total_size = F.size("one").cast("long") + F.size("other")
    edges = pairs.filter(
        overlap >= _ceil_times(total_size, similarity.ratio / (1 + similarity.ratio))
    )
    return edges.withColumn("jaccard", overlap / (total_size - overlap)).drop(
        "one", "other"
    )
