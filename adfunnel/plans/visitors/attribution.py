"""Last-click, linear and Markov attribution. All avoid a many-to-many join of a visitor's clicks and applications."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from adfunnel.functions.measures import is_track
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.keyed import grand_total, join_lookup
from adfunnel.operators.random_walks import hitting_probabilities
from adfunnel.operators.sequences import Sequences, join_as_of
from adfunnel.plans.visitors.journeys import WEEK_SECONDS
from adfunnel.schemas import CLICK, CONVERSION
from adfunnel.scratch import materialize

_CHANNEL_KEYS = ("publisher_id", "campaign_id")

# Sum credit as decimals to avoid precision loss: it is later computed as the small difference of two large sums.
_CREDIT_TYPE = "decimal(38,22)"


def attribute_last_click(
    tracking: DataFrame, lookback: int = WEEK_SECONDS
) -> DataFrame:
    """Attribute each application to the visitor's last click on that job in the prior `lookback` seconds, if any."""
    conversions = materialize(
        stored_events(tracking, [CONVERSION]).select(
            "create_time", "uid", "job_id", "ts"
        )
    )
    clicks = stored_clicks(tracking).select(
        "uid", "job_id", "ts", "create_time", *_CHANNEL_KEYS
    )
    # Most clicks never convert, so filter them out before the sort.
    clicks = join_lookup(
        clicks,
        conversions.select("uid", "job_id").distinct(),
        ["uid", "job_id"],
        "left_semi",
    )
    delay = unix_seconds("ts") - unix_seconds("latest.ts")
    columns = {
        "click_key": col("latest.create_time"),
        "publisher_id": col("latest.publisher_id"),
        "campaign_id": col("latest.campaign_id"),
        "seconds_to_apply": delay,
    }
    return join_as_of(conversions, materialize(clicks), ["uid", "job_id"]).select(
        "create_time",
        "job_id",
        "ts",
        *[when(delay <= lookback, expr).alias(name) for name, expr in columns.items()],
    )


def attribute_linear_credit(
    tracking: DataFrame, lookback: int = WEEK_SECONDS
) -> DataFrame:
    """Split each application's credit equally among the visitor's clicks in the prior `lookback` seconds.

    Returns the `credit` and `assisted` applications per publisher and campaign; unattributed applications are
    grouped under null ids. A click gets a share of every application in its attribution window, computed as the
    difference between the running sums at the window's end and start.
    """
    channel_cols = [
        when(is_track(CLICK), col(name)).alias(name) for name in _CHANNEL_KEYS
    ]
    events = stored_events(tracking, [CLICK, CONVERSION])
    events = materialize(
        events.select(
            "uid", "custom_track", unix_seconds("ts").alias("second"), *channel_cols
        )
    )
    sequences = _per_second_sequences("uid")
    regular_events, skewed_events = sequences.split_by_length(events)
    # Per-second pre-aggregation and time bucketing are only worth the cost for the few high-volume visitors.
    skewed_counts = materialize(skewed_events.groupBy(skewed_events.columns).count())
    return (
        _credit_entries(
            regular_events.withColumn("count", lit(1)), sequences.uncut(), lookback
        )
        .union(_credit_entries(skewed_counts, sequences, lookback))
        .groupBy(*_CHANNEL_KEYS)
        .agg(
            F.sum("credit").cast("double").alias("credit"),
            F.sum("assisted").alias("assisted"),
        )
        .filter(col("assisted") > 0)
    )


def _credit_entries(
    events: DataFrame, sequences: Sequences, lookback: int
) -> DataFrame:
    """Return rows that sum to each channel's `credit` and `assisted`. Each input row represents `count` events."""
    applications = events.filter(is_track(CONVERSION))
    clicks = join_lookup(
        events.filter(is_track(CLICK)),
        applications.select("uid").distinct(),
        ["uid"],
        "left_semi",
    )
    clicks = materialize(clicks.select("uid", "second", *_CHANNEL_KEYS, "count"))
    conversions = applications.groupBy("uid", "second").agg(
        F.sum("count").alias("applications")
    )
    conversions = materialize(
        _with_touch_count(conversions, clicks, sequences, lookback)
    )
    unattributed = conversions.filter(col("touches") == 0).select(
        col("applications").cast(_CREDIT_TYPE).alias("credit"),
        col("applications").alias("assisted"),
    )
    attributed = _credit_deltas(
        clicks, conversions.filter(col("touches") > 0), sequences, lookback
    )
    return attributed.unionByName(unattributed, allowMissingColumns=True)


def _per_second_sequences(*keys: str) -> Sequences:
    """Define sequences over rows pre-aggregated per second, bucketed by day."""
    return Sequences(keys, ["second"], floor(col("second") / 86_400))


def _rows(*rows: dict[str, Column]) -> Column:
    """Explode each input row into one row per given mapping, with all columns cast to long."""
    structs = [
        struct(*[value.cast("long").alias(name) for name, value in row.items()])
        for row in rows
    ]
    return inline(array(*structs))


def _with_touch_count(
    conversions: DataFrame, clicks: DataFrame, sequences: Sequences, lookback: int
) -> DataFrame:
    """Add `touches`, the click count in the lookback window, as a running sum of clicks entering and leaving it."""
    second, count = col("second"), col("count")
    touch_deltas = clicks.select(
        "uid",
        _rows(
            {"second": second, "change": count},
            {"second": second + lookback + 1, "change": -count},
        ),
    )
    timeline = conversions.unionByName(touch_deltas, allowMissingColumns=True)
    running_totals = sequences.with_running(timeline, F.sum, touches="change")
    return (
        running_totals.dropna(subset="applications").fillna(0, "touches").drop("change")
    )


def _credit_deltas(
    clicks: DataFrame, conversions: DataFrame, sequences: Sequences, lookback: int
) -> DataFrame:
    """Return each visitor's signed running sums of shares and applications at window bounds, to sum per channel.

    For `assisted`, a click's window is trimmed to start after that of the channel's previous click, to avoid
    double-counting applications. This needs a third boundary row only if the two windows overlap.
    """
    second, count = col("second"), col("count")
    previous_window_end = col("previous.second") + lookback
    overlaps = previous_window_end >= second
    boundaries = (
        replace(sequences, keys=["uid", *_CHANNEL_KEYS])
        .with_previous(clicks, "second")
        .select(
            "uid",
            *_CHANNEL_KEYS,
            _rows(
                {"second": second + lookback, "clicks": count, "sign": lit(1)},
                {
                    "second": second - 1,
                    "clicks": -count,
                    "sign": when(overlaps, 0).otherwise(-1),
                },
                {
                    "second": when(overlaps, previous_window_end),
                    "clicks": lit(0),
                    "sign": lit(-1),
                },
            ),
        )
        .dropna(subset="second")
    )
    shares = conversions.withColumn(
        "share", (col("applications") / col("touches")).cast(_CREDIT_TYPE)
    )
    timeline = boundaries.unionByName(shares.drop("touches"), allowMissingColumns=True)
    running_totals = sequences.with_running(
        timeline, F.sum, shares="share", applied="applications"
    )
    return running_totals.dropna(subset="sign").select(
        *_CHANNEL_KEYS,
        _multiply_exact(col("shares"), col("clicks")).alias("credit"),
        (col("applied") * col("sign")).alias("assisted"),
    )


def _multiply_exact(credit: Column, count: Column) -> Column:
    """Multiply the integer and fractional parts separately, so Spark does not round the product to six decimals."""
    integer_part = floor(credit).cast("long")
    fraction = (credit % 1).cast("decimal(22,22)")
    return (
        (integer_part * count).cast("decimal(15,0)")
        + fraction * count.cast("decimal(12,0)")
    ).cast(_CREDIT_TYPE)


def removal_effects(tracking: DataFrame) -> DataFrame:
    """Compute the share of applications lost by removing each publisher from a Markov chain of visitor paths.

    The loss comes from converting paths through the publisher: the probability of reaching it times the
    probability of converting from there. The chain therefore only needs to be solved once for all publishers.
    """
    probs = hitting_probabilities(_count_path_transitions(tracking))
    reach_probs = probs.filter(col("source") == "start").select(
        col("target").alias("state"), "chance"
    )
    conversion_probs = probs.filter(col("target") == "applied").select(
        col("source").alias("state"), "chance"
    )
    baseline_prob = grand_total(
        reach_probs.filter(col("state") == "applied"), F.sum("chance")
    )
    effects = (
        reach_probs.filter(~col("state").isin("start", "applied", "lost"))
        .join(conversion_probs.withColumnRenamed("chance", "onward"), "state", "left")
        .select(
            col("state").try_cast("double").alias("publisher_id"),
            try_divide(col("chance") * zeroifnull("onward"), baseline_prob).alias(
                "removal_effect"
            ),
        )
    )
    effects = materialize(effects)
    total_effect = grand_total(effects, F.sum("removal_effect"))
    return effects.withColumn(
        "credit_share", try_divide("removal_effect", total_effect)
    )


def _count_path_transitions(tracking: DataFrame) -> DataFrame:
    """Count state transitions from 'start' through the clicked publishers to the first application, or to 'lost'."""
    identified = tracking.filter(col("uid").isNotNull())
    first_conversions = (
        stored_events(identified, [CONVERSION])
        .groupBy("uid")
        .agg(F.min("ts").alias("applied_at"))
    )
    clicks = join_lookup(stored_clicks(identified), first_conversions, ["uid"])
    path_clicks = clicks.filter(col("ts") <= coalesce("applied_at", "ts")).select(
        "uid",
        "ts",
        "create_time",
        "publisher_id",
        col("applied_at").isNotNull().alias("applies"),
    )
    transition_counts = (
        Sequences.of_events("uid")
        .with_previous(path_clicks, "publisher_id")
        .groupBy(
            col("previous.publisher_id").alias("before"), "publisher_id", "applies"
        )
        .count()
    )
    # Each click adds an edge to the terminal state and cancels the previous click's with a negative weight.
    prev = col("before").cast("string")
    current = col("publisher_id").cast("string")
    terminal = when(col("applies"), "applied").otherwise("lost")
    count = col("count")
    steps = [
        (coalesce(prev, lit("start")), current, count),
        (current, terminal, count),
        (prev, terminal, -count),
    ]
    edges = [
        struct(src.alias("source"), dst.alias("target"), weight.alias("weight"))
        for src, dst, weight in steps
    ]
    return (
        transition_counts.select(inline(array(*edges)))
        .dropna(subset="source")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > 0)
    )
