"""Cluster jobs by traffic, cost and conversion metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from adfunnel.functions.measures import funnel_totals
from adfunnel.operators.events import stored_events
from adfunnel.scratch import materialize

FEATURES = ("log_clicks", "cost_per_click", "conversion_rate", "qualified_per_click")

# Restart k-means with a new seed if more than this fraction of the variance is unexplained.
_GOOD_FIT_THRESHOLD = 0.5
_MAX_STARTS = 5
# Squares of larger values would overflow.
_MAX_FEATURE_MAGNITUDE = 1e100


def job_features(tracking: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each job with at least one click."""
    totals = (
        stored_events(tracking)
        .groupBy("job_id")
        .agg(*funnel_totals())
        .filter(col("clicks") > 0)
    )
    per_click = [
        try_divide(name, "clicks") for name in ("spend", "conversions", "qualified")
    ]
    return totals.select("job_id", log("clicks"), *per_click).toDF("job_id", *FEATURES)


def segment_jobs(tracking: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each job's features and k-means `segment`, fitted on z-scores and numbered by ascending traffic."""
    jobs = materialize(job_features(tracking))
    z_scores, total_sum_of_squares = _z_scores(jobs)
    if not total_sum_of_squares:
        return jobs.withColumn("segment", lit(0))
    vectorized = jobs.withColumn("features", array_to_vector(array(*z_scores)))
    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-2).fit(vectorized)
        )
        if (
            models[-1].summary.trainingCost
            <= _GOOD_FIT_THRESHOLD * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(vectorized).select(
        *jobs.columns, segment_ids[col("prediction")].alias("segment")
    )


def _z_scores(jobs: DataFrame) -> tuple[list[Column], int]:
    """Return feature z-scores and their total sum of squares. Constant, missing or out-of-range values score 0."""
    values = [
        when(F.abs(name) < _MAX_FEATURE_MAGNITUDE, col(name)) for name in FEATURES
    ]
    stats = jobs.select(
        [struct(avg(value), stddev_pop(value), F.count(value)) for value in values]
    ).first()
    z_scores = [
        zeroifnull((value - mean) / stddev) if stddev else lit(0.0)
        for value, (mean, stddev, _) in zip(values, stats)
    ]
    return z_scores, sum(count for _, stddev, count in stats if stddev)
