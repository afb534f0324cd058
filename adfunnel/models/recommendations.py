"""Job recommendations based on job-to-job click transitions, with a popularity fallback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    log2,
    sequence,
    struct,
    zeroifnull,
)

from adfunnel.operators.keyed import grand_total, join_lookup, top_per_key
from adfunnel.operators.sequences import Sequences, rank_by_size
from adfunnel.scratch import materialize, materialize_as_table

# Added to each job's transition count to shrink probabilities estimated from few observations.
_SHRINKAGE = 20


def recommend_jobs(clicks: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend to each visitor the `top_k` jobs in `clicks` that the visitor has not clicked.

    The model is a Markov chain over all visitors' transitions between consecutive first-time job visits, counted in
    both directions. A job's score is its highest transition probability from any of the visitor's jobs, plus its share
    of all visits. The ranking is exact without scoring every job: a job can reach the top k only if it ranks highly
    for one of the visitor's jobs or by popularity. Internally, jobs are identified by their popularity `rank`.
    """
    visits = materialize(
        clicks.dropna(subset="uid")
        .groupBy("uid", "job_id")
        .agg(F.min("ts").alias("ts"))
    )
    jobs = rank_by_size(visits.groupBy("job_id").count(), "job_id", "count", "rank")
    jobs = materialize_as_table(
        jobs.withColumn("popularity", col("count") / grand_total(visits, count("*")))
    )
    visits = materialize(visits.join(jobs, "job_id").select("uid", "ts", "rank"))
    visit_counts = visits.groupBy("uid").agg(count("*").alias("visited"))
    candidates = (
        _top_transition_candidates(visits, visit_counts, _steps(visits, jobs), top_k)
        .unionByName(
            _popularity_candidates(visits, visit_counts, top_k),
            allowMissingColumns=True,
        )
        .unionByName(
            visits.select("uid", "rank", lit(True).alias("seen")),
            allowMissingColumns=True,
        )
        .groupBy("uid", "rank")
        .agg(zeroifnull(F.max("chance")).alias("chance"), count("seen").alias("seen"))
        .filter(col("seen") == 0)
    )
    scored = candidates.join(jobs, "rank").withColumn(
        "score", col("chance") + col("popularity")
    )
    return top_per_key(scored, ["uid"], [desc("score"), "rank"], top_k).select(
        "uid", "place", "job_id", "score"
    )


def _steps(visits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return transitions between job ranks (`origin` to `rank`), with probability `chance` and `position` by score."""
    lagged = (
        Sequences.in_time(["uid"], "ts", "rank")
        .with_previous(visits, "rank")
        .dropna(subset="previous")
    )
    endpoints = [col("previous.rank"), col("rank")]
    directed_pairs = [
        struct(src.alias("origin"), dst.alias("rank"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    counts = materialize(
        lagged.select(inline(array(*directed_pairs))).groupBy("origin", "rank").count()
    )
    totals = counts.groupBy("origin").agg(F.sum("count").alias("total"))
    prob = (col("count") / (col("total") + _SHRINKAGE)).alias("chance")
    transitions = (
        join_lookup(counts, totals, ["origin"], "inner")
        .select("origin", "rank", prob)
        .join(jobs, "rank")
    )
    transitions = transitions.withColumn("badness", -col("chance") - col("popularity"))
    by_score = Sequences(
        ["origin"], ["badness", "rank"], floor(-log(-col("badness")) * 100)
    )
    return by_score.with_position(transitions, "position").select(
        "origin", "rank", "chance", "position"
    )


def _top_transition_candidates(
    visits: DataFrame, visit_counts: DataFrame, transitions: DataFrame, top_k: int
) -> DataFrame:
    """Select enough top transitions from each visited job to leave `top_k` after excluding visited jobs.

    The join key includes a log2 bucket of the position, so a visit matches at most twice the transitions it needs.
    """
    max_position = col("visited") + top_k
    origins = join_lookup(visits, visit_counts, ["uid"], "inner").withColumnRenamed(
        "rank", "origin"
    )
    origins = origins.withColumn(
        "band", explode(sequence(lit(0), floor(log2(max_position))))
    )
    joined = join_lookup(
        origins,
        transitions.withColumn("band", floor(log2("position"))),
        ["origin", "band"],
        "inner",
    )
    return joined.filter(col("position") <= max_position).select(
        "uid", "rank", "chance"
    )


def _popularity_candidates(
    visits: DataFrame, visit_counts: DataFrame, top_k: int
) -> DataFrame:
    """Return candidate ranks that include each visitor's most popular unvisited jobs, for any number of visits.

    Each such job is at most `top_k` ranks below either the top of the ranking or a visited job.
    """
    popular = join_lookup(visits, visit_counts, ["uid"], "inner").filter(
        col("rank") < col("visited") + top_k
    )
    start_ranks = popular.select("uid", "rank").union(
        visit_counts.select("uid", lit(0))
    )
    return start_ranks.select(
        "uid", explode(sequence(col("rank") + 1, col("rank") + top_k)).alias("rank")
    )
