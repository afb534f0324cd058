"""Aggregate and ratio expressions for funnel metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    try_divide,
    when,
)

from adfunnel.schemas import CLICK, CONVERSION, QUALIFIED, UNQUALIFIED

TRACK_COUNT_COLUMNS = {
    CLICK: "clicks",
    CONVERSION: "conversions",
    QUALIFIED: "qualified",
    UNQUALIFIED: "unqualified",
}
TOTAL_COLUMNS = (*TRACK_COUNT_COLUMNS.values(), "spend")


def is_number(name: str) -> Column:
    """Check whether a double column is neither null nor NaN."""
    return col(name).isNotNull() & ~isnan(name)


def is_finite(name: str) -> Column:
    """Check whether a double column is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(name) < math.inf


def zero_if_missing(name: str) -> Column:
    """Replace null and NaN with 0 in a double column. Adding 0.0 also normalises -0.0 to 0.0."""
    return coalesce(nanvl(name, lit(0.0)), lit(0.0)) + 0.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def is_track(track: str) -> Column:
    """Check whether the event's `custom_track` equals `track`. The match is case- and whitespace-sensitive."""
    return col("custom_track") == track


def count_track(track: str) -> Column:
    """Count the events for `track`, aliased to its name in `TRACK_COUNT_COLUMNS`."""
    return count_if(is_track(track)).alias(TRACK_COUNT_COLUMNS[track])


def click_spend() -> Column:
    """Sum the click bids, returning 0 if there are no clicks. Bids on other tracks are not charged."""
    return F.sum(when(is_track(CLICK), col("bid")).otherwise(0.0)).alias("spend")


def funnel_totals() -> list[Column]:
    """Return aggregates for the four event counts and the spend, named as in `TOTAL_COLUMNS`."""
    return [*map(count_track, TRACK_COUNT_COLUMNS), click_spend()]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and keep its name, for rolling totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


def mean_bid(spend: Column | str, clicks: Column | str) -> Column:
    """Return the mean bid to the cent. Round to six decimals first so summation order cannot flip a half-cent tie."""
    return F.round(F.round(try_divide(spend, clicks), 6), 2)
