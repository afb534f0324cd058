"""Visitor journeys from a search or click to an application."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    median,
    unix_seconds,
    when,
)

from adfunnel.functions.event_time import time_bucket
from adfunnel.functions.measures import is_track
from adfunnel.functions.web import search_term, site_section
from adfunnel.operators.events import stored_events, rows_with_event_time
from adfunnel.operators.keyed import join_lookup
from adfunnel.operators.sequences import Sequences, with_follow_up_flag
from adfunnel.plans.visitors.sessions import SESSION_GAP_SECONDS
from adfunnel.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED
from adfunnel.scratch import materialize

WEEK_SECONDS = 7 * 86_400


def ordered_funnel(
    tracking: DataFrame, window_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Count visitors per job who clicked, applied within the window, then qualified, with median time to apply.

    Events are pre-aggregated to four timestamps per visitor, job and hour, from a set of at most 3,600 values. The
    first application after the first click either follows it in the same hour or is the first of a later hour.
    """
    second = unix_seconds("ts")
    hourly = (
        stored_events(
            tracking.filter(col("uid").isNotNull()), [CLICK, CONVERSION, QUALIFIED]
        )
        .groupBy("uid", "job_id", time_bucket("ts", 3600))
        .agg(
            F.min(when(is_track(CLICK), second)).alias("click"),
            collect_set(when(is_track(CONVERSION), second)).alias("applications"),
            F.max(when(is_track(QUALIFIED), second)).alias("verdict"),
        )
        .withColumn("first_application", array_min("applications"))
        .withColumn(
            "after_click",
            array_min(F.filter("applications", lambda ts: ts >= col("click"))),
        )
        .withColumn(
            "clicked_at", F.min("click").over(Window.partitionBy("uid", "job_id"))
        )
    )
    first_apply_at = col("first_application")
    clicked_at = col("clicked_at")
    visitors = hourly.groupBy("uid", "job_id", "clicked_at").agg(
        F.min(
            when(first_apply_at >= clicked_at, first_apply_at).otherwise(
                col("after_click")
            )
        ).alias("applied_at"),
        F.max("verdict").alias("qualified_at"),
    )
    delay = col("applied_at") - clicked_at
    has_applied = delay <= window_seconds
    # The exact median keeps one counter per distinct delay, of which there are at most `window_seconds` + 1.
    return (
        visitors.filter(clicked_at.isNotNull())
        .groupBy("job_id")
        .agg(
            count("*").alias("clicked"),
            count_if(has_applied).alias("applied"),
            count_if(has_applied & (col("qualified_at") >= col("applied_at"))).alias(
                "qualified"
            ),
            median(when(has_applied, delay)).alias("median_seconds"),
        )
    )


def outcomes_by_job(tracking: DataFrame) -> DataFrame:
    """Count each job's applicants by latest outcome, unlike the report, which also counts superseded outcomes.

    An applicant is a visitor with an application or a qualification outcome. `conflicting` counts those with
    both outcomes; ties within the same second resolve to unqualified.
    """
    qualified_at = col(QUALIFIED)
    unqualified_at = col(UNQUALIFIED)
    applicants = (
        stored_events(
            tracking.filter(col("uid").isNotNull()),
            [CONVERSION, QUALIFIED, UNQUALIFIED],
        )
        .groupBy("job_id", "uid")
        .agg(
            *[
                F.max(when(is_track(outcome), col("ts"))).alias(outcome)
                for outcome in (QUALIFIED, UNQUALIFIED)
            ]
        )
    )
    latest_outcome_at = greatest(qualified_at, unqualified_at)
    return applicants.groupBy("job_id").agg(
        count("*").alias("applicants"),
        count_if(~latest_outcome_at.eqNullSafe(unqualified_at)).alias("qualified"),
        count_if(latest_outcome_at == unqualified_at).alias("unqualified"),
        count_if(latest_outcome_at.isNull()).alias("pending"),
        count_if(qualified_at.isNotNull() & unqualified_at.isNotNull()).alias(
            "conflicting"
        ),
    )


def searches_by_term(
    tracking: DataFrame, window_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count searches, distinct visitors and searches that converted within `window_seconds`, per search term."""
    searches = (
        rows_with_event_time(tracking.filter(col("dl").contains("/search?")))
        .select("uid", "ts", explode(array(search_term(col("dl")))).alias("term"))
        .dropna(subset="term")
    )
    applications = rows_with_event_time(tracking.filter(is_track(CONVERSION)))
    return (
        with_follow_up_flag(
            searches, applications, ["uid"], window_seconds, "converted"
        )
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_distinct("uid").alias("visitors"),
            count_if("converted").alias("converted_searches"),
        )
    )


def section_transitions(
    tracking: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the count and share of transitions from each site section to every other section, or to '(exit)'."""
    views = rows_with_event_time(tracking.filter(col("uid").isNotNull())).select(
        "uid", "ts", "create_time", site_section(col("dl")).alias("from_section")
    )
    is_same_session = unix_seconds("next.ts") - unix_seconds("ts") <= gap_seconds
    transitions = materialize(
        Sequences.of_events("uid")
        .with_next(views, "ts", "from_section")
        .withColumn(
            "to_section",
            when(is_same_session, col("next.from_section")).otherwise("(exit)"),
        )
        .filter(col("from_section") != col("to_section"))
        .groupBy("from_section", "to_section")
        .agg(count("*").alias("moves"))
    )
    outgoing_totals = transitions.groupBy("from_section").agg(
        F.sum("moves").alias("departures")
    )
    share = (col("moves") / col("departures")).alias("share")
    return join_lookup(transitions, outgoing_totals, ["from_section"]).select(
        *transitions.columns, share
    )
