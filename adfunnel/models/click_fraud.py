"""Unsupervised fraud scoring of paid clicks against baseline visitor behaviour.

Each fraud signal is an anomaly score ("surprise") in nats: how much better the visitor's observed rate explains its
behaviour than the baseline rate does. Signals are additive and reported separately, so the final score is explainable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from adfunnel.functions.measures import clamp, count_track, is_finite, sum_columns
from adfunnel.functions.web import browser_family, device_kind
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.keyed import grand_total, join_lookup
from adfunnel.operators.sequences import with_previous_visitor_event
from adfunnel.plans.visitors.invalid_clicks import REPEAT_WINDOW_SECONDS
from adfunnel.schemas import CONVERSION
from adfunnel.scratch import materialize

FRAUD_SIGNALS = ("timing", "repetition", "device", "yield", "anonymity")

# Midpoint and scale of the sigmoid that maps the total anomaly score to the fraud score.
_EVEN_ODDS_NATS = 20.0
_SCALE_NATS = 4.0
# A publisher's allowed share of cookieless clicks is twice the median across publishers, clamped to these bounds.
_ANONYMOUS_SHARES = 0.01, 0.5


def fraud_scores(tracking: DataFrame) -> DataFrame:
    """Return the anomaly scores, the top signal as `reason`, and a fraud `score` per visitor and publisher with clicks.

    `score` ranges from 0 to 1. `visitor_score` and `publisher_score` are its click-weighted means.
    A publisher's cookieless clicks are grouped into one row with a null `uid`. They come from many visitors, so only
    the anonymity signal applies: how far their share of the publisher's clicks exceeds the baseline.
    """
    anomaly_scores = [col(f"{signal}_surprise") for signal in FRAUD_SIGNALS]
    signal_structs = [
        struct(value.alias("nats"), lit(signal).alias("sign"))
        for signal, value in zip(FRAUD_SIGNALS, anomaly_scores)
    ]
    scored = materialize(
        _with_anomaly_scores(_aggregate_behaviour(tracking)).withColumns(
            {
                "reason": greatest(*signal_structs)["sign"],
                "score": 1
                / (1 + exp((_EVEN_ODDS_NATS - sum(anomaly_scores)) / _SCALE_NATS)),
            }
        )
    )
    suspicious_clicks = F.sum(col("score") * col("clicks"))
    clicks = F.sum("clicks")
    publisher_scores = scored.groupBy("publisher_id").agg(
        (suspicious_clicks / clicks).alias("publisher_score")
    )
    visitor_window = Window.partitionBy("uid")
    return join_lookup(scored, publisher_scores, ["publisher_id"]).select(
        *scored.columns,
        (suspicious_clicks.over(visitor_window) / clicks.over(visitor_window)).alias(
            "visitor_score"
        ),
        "publisher_score",
    )


def _aggregate_behaviour(tracking: DataFrame) -> DataFrame:
    """Aggregate total, rapid and repeated clicks, spend, conversions and device rarity per visitor and publisher."""
    device = concat_ws(
        "|", device_kind(col("md")), browser_family(col("bn")), "sr"
    ).alias("device")
    clicks = stored_clicks(tracking).select(
        "uid", "ts", "create_time", "job_id", "publisher_id", "bid", device
    )
    per_device = materialize(
        with_previous_visitor_event(clicks, ["ts", "job_id"])
        .groupBy("uid", "publisher_id", "device")
        .agg(
            count("*").alias("clicks"),
            F.sum(when(is_finite("bid"), col("bid")).otherwise(0.0)).alias("spend"),
            count_if(
                unix_seconds("ts") - unix_seconds("previous.ts")
                <= REPEAT_WINDOW_SECONDS
            ).alias("hasty"),
            count_if(col("job_id") == col("previous.job_id")).alias("repeated"),
        )
    )
    rarity = log(grand_total(per_device, count("*")) / col("count")).alias("rarity")
    device_rarity = per_device.groupBy("device").count().select("device", rarity)
    visitor_stats = (
        join_lookup(per_device, device_rarity, ["device"])
        .groupBy("uid", "publisher_id")
        .agg(
            *sum_columns("clicks", "spend", "hasty", "repeated"),
            (F.sum(col("rarity") * col("clicks")) / F.sum("clicks")).alias("rarity"),
        )
    )
    join_key = struct("uid", "publisher_id").alias("pair")
    conversions = (
        stored_events(tracking, [CONVERSION])
        .groupBy(join_key)
        .agg(count_track(CONVERSION))
    )
    return materialize(
        visitor_stats.select("*", join_key)
        .join(conversions, "pair", "left")
        .fillna(0, "conversions")
    )


def _with_anomaly_scores(df: DataFrame) -> DataFrame:
    df = df.withColumn(
        "fruitless", greatest(col("clicks") - col("conversions"), lit(0))
    )
    has_cookie = col("uid").isNotNull()
    baselines = struct(
        _baseline_rate("hasty"),
        _baseline_rate("repeated"),
        avg("rarity").alias("rarity"),
    )
    publisher_stats = df.groupBy("publisher_id").agg(
        _baseline_rate("fruitless").alias("fruitless_rate"),
        F.sum("clicks").alias("publisher_clicks"),
        (F.sum(when(has_cookie, 0).otherwise(col("clicks"))) / F.sum("clicks")).alias(
            "anonymous_share"
        ),
    )
    allowed_share = clamp(
        2 * percentile_approx("anonymous_share", 0.5), *_ANONYMOUS_SHARES
    )
    visitor_signals = {
        "timing": _excess_log_likelihood_ratio("hasty", col("ordinary.hasty")),
        "repetition": _excess_log_likelihood_ratio(
            "repeated", col("ordinary.repeated")
        ),
        "device": greatest(col("rarity") - col("ordinary.rarity"), lit(0.0)),
        "yield": _excess_log_likelihood_ratio("fruitless", col("fruitless_rate")),
    }
    signals = {
        signal: when(has_cookie, nats) for signal, nats in visitor_signals.items()
    }
    signals["anonymity"] = when(
        ~has_cookie,
        _excess_log_likelihood_ratio(
            "clicks", col("allowed_share"), "publisher_clicks"
        ),
    )
    anomaly_scores = [
        zeroifnull(nats).alias(f"{signal}_surprise") for signal, nats in signals.items()
    ]
    return (
        join_lookup(df, publisher_stats, ["publisher_id"])
        .withColumn("ordinary", grand_total(df.filter(has_cookie), baselines))
        .withColumn("allowed_share", grand_total(publisher_stats, allowed_share))
        .select(
            "uid", "publisher_id", "clicks", "spend", "conversions", *anomaly_scores
        )
    )


def _baseline_rate(name: str) -> Column:
    """Return the smoothed per-click rate of `name`, in (0, 1). Visitors are weighted equally to resist click floods."""
    return ((F.sum(col(name) / col("clicks")) + 1) / (count("*") + 2)).alias(name)


def _excess_log_likelihood_ratio(
    name: str, baseline: Column, trials_col: str = "clicks"
) -> Column:
    """Return the binomial log-likelihood ratio if the observed rate exceeds `baseline`, otherwise 0."""
    hits = col(name)
    misses = col(trials_col) - col(name)
    rate = hits / col(trials_col)
    nats = hits * log(rate / baseline) + zeroifnull(
        misses * log((1 - rate) / (1 - baseline))
    )
    return when(rate > baseline, nats).otherwise(0.0)
