"""Propensity models for click-to-application conversion and application qualification."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, floor, log, unix_seconds

from adfunnel.functions.measures import is_track
from adfunnel.functions.web import browser_family, clean_tag, device_kind, referrer_host
from adfunnel.models import classifier
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.job_lookup import job_attributes
from adfunnel.operators.keyed import join_lookup
from adfunnel.operators.sequences import Sequences, with_follow_up_flag
from adfunnel.schemas import CONVERSION, QUALIFIED, UNQUALIFIED

CONVERSION_SECONDS = 3600


def _event_features() -> dict[str, Column]:
    device = device_kind(col("md"))
    return {
        "publisher": col("publisher_id"),
        "referrer": referrer_host(col("rl")),
        "medium": clean_tag(col("utm_medium")),
        "device": device,
        "browser": concat_ws(" ", device, browser_family(col("bn"))),
        "signed_in": col("id").isNotNull(),
    }


def _with_features(examples: DataFrame, **features: Column) -> DataFrame:
    return examples.withColumn(
        "traits", concat("traits", classifier.hash_features(features))
    )


def _with_job_features(examples: DataFrame, jobs: DataFrame) -> DataFrame:
    enriched = join_lookup(examples, job_attributes(jobs, "category"), ["job_id"])
    return _with_features(enriched, category=col("category"))


def click_examples(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build point-in-time features for each click with a `uid`, labelled by whether it `converted` within an hour."""
    identified = tracking.filter(col("uid").isNotNull())
    clicks = stored_clicks(identified).select(
        "create_time",
        "uid",
        "job_id",
        "ts",
        classifier.hash_features(_event_features()),
    )
    gap_seconds = unix_seconds("ts") - unix_seconds("previous.ts")
    with_lag_features = _with_features(
        Sequences.of_events("uid").with_previous(clicks, "ts", "job_id"),
        pause=floor(log(4.0, gap_seconds + 1)),
        same_job=col("job_id") == col("previous.job_id"),
    )
    conversions = stored_events(identified, [CONVERSION])
    labelled = with_follow_up_flag(
        with_lag_features,
        conversions,
        ["uid", "job_id"],
        CONVERSION_SECONDS,
        "converted",
    )
    return _with_job_features(labelled, jobs).select(
        "create_time", "ts", "converted", "traits"
    )


def verdict_examples(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build traffic and job features for each qualification outcome, labelled by `is_qualified`."""
    outcomes = stored_events(tracking, [QUALIFIED, UNQUALIFIED]).select(
        "create_time",
        "ts",
        "job_id",
        is_track(QUALIFIED).alias("is_qualified"),
        classifier.hash_features(_event_features()),
    )
    return _with_job_features(outcomes, jobs).select(
        "create_time", "ts", "is_qualified", "traits"
    )


def train_conversion_model(examples: DataFrame, cutoff: date, model_path: str) -> None:
    """Train on clicks whose conversion window closed before `cutoff`, so later events cannot leak into labels."""
    is_window_closed = col("ts") + timedelta(seconds=CONVERSION_SECONDS) < cutoff
    classifier.train(examples.filter(is_window_closed), "converted", model_path)


def train_qualification_model(
    examples: DataFrame, cutoff: date, model_path: str
) -> None:
    """Train on the qualification outcomes before `cutoff`."""
    classifier.train(examples.filter(col("ts") < cutoff), "is_qualified", model_path)


def score_since(examples: DataFrame, start_date: date, model_path: str) -> DataFrame:
    """Score the examples on or after `start_date` with the model saved at `model_path`."""
    return classifier.score(examples.filter(col("ts") >= start_date), model_path).drop(
        "ts"
    )
