"""Train, save and apply a logistic regression over hashed categorical features."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, pmod, xxhash64

from adfunnel.scratch import materialize

# Number of feature hashing buckets. Every bucket in use gets a weight, so no value is dropped.
_NUM_HASH_BUCKETS = 1 << 20
# Precision of the Gaussian prior (L2 penalty) on each weight: weights of rare values stay near 0 without enough data.
_PRIOR_PRECISION = 5.0


def hash_features(features: Mapping[str, Column]) -> Column:
    """Build the `traits` column from the hash bucket of each feature's 'name=value'. Null is its own category."""
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return array(
        *(
            pmod(xxhash64(token), lit(_NUM_HASH_BUCKETS)).cast("string")
            for token in tokens
        )
    ).alias("traits")


def train(examples: DataFrame, label_col: str, path: str) -> None:
    """Train a model to predict the boolean `label_col` from `traits` and save it to `path`, which must not exist.

    Identical examples are aggregated into one weighted row before fitting. A pseudo-example of weight 0.5 is added
    per class as a prior, which keeps the model well defined when a class is missing from the data.
    """
    counts = examples.groupBy(
        "traits", col(label_col).cast("double").alias("label")
    ).count()
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        hash_features({"prior": lit(True)}), "id", lit(0.5)
    )
    weighted = materialize(counts.union(prior))
    (total_weight,) = weighted.select(F.sum("count")).first()
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_NUM_HASH_BUCKETS
        ),
        LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(weighted).save(path)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Score `examples` with the model saved at `path`, replacing `traits` with the positive-class `probability`."""
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    ).drop("traits")
