"""Week-ahead forecast of hourly clicks per publisher."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
)

from adfunnel.operators.keyed import grand_total
from adfunnel.plans.performance.publishers import HOURS_PER_WEEK, hourly_clicks
from adfunnel.scratch import materialize

# Prior strengths: the click count at which an observed seasonal profile and its prior have equal weight.
_PRIOR_CLICKS_ALL = 200
_PRIOR_CLICKS_PUBLISHER = 5000
# A publisher counts as active from the day its cumulative weighted clicks reach this fraction of its total.
_OUTLIER_FRACTION = 0.005


def forecast_week(
    tracking: DataFrame, start_date: date, half_life_days: float = 14.0
) -> DataFrame:
    """Return the `forecast` and `actual_clicks` per publisher for each of the 168 hours from `start_date`.

    Uses all earlier clicks, exponentially decayed with a half-life of `half_life_days`. The forecast is the publisher's
    mean daily clicks since it became active, times the global day-of-week factor, times the hour's share of the
    publisher's daily clicks. The hourly profiles of small publishers are shrunk towards the global profile.
    """
    start_hour = (start_date - date(1970, 1, 1)).days * 24
    decay = 0.5 ** (1 / half_life_days)
    hourly = materialize(
        hourly_clicks(tracking).withColumn("hour", col("hour") - start_hour)
    )
    hour = col("hour")
    history = hourly.filter(hour < 0).withColumn("age", -floor(hour / 24))
    history = history.withColumn("clicks", col("clicks") * F.pow(decay, "age"))
    observed = history.groupBy(
        "publisher_id", pmod(hour, lit(HOURS_PER_WEEK)).alias("hour")
    ).sum("clicks")
    week = (
        _active_days(history)
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .join(
            observed.toDF("publisher_id", "hour", "clicks"),
            ["publisher_id", "hour"],
            "left",
        )
        .join(
            hourly.withColumnRenamed("clicks", "actual_clicks"),
            ["publisher_id", "hour"],
            "left",
        )
        .fillna(0, ["clicks", "actual_clicks"])
        .withColumns({"weekday": floor(hour / 24), "time_of_day": hour % 24})
        .withColumn("all_clicks", grand_total(history, F.sum("clicks")))
    )
    days, weekday = col("days"), col("weekday")
    daily_mean = _sum_over_partition("clicks", "publisher_id") / _geometric_sum(
        lit(decay), decay, days
    )
    weekday_weight = _geometric_sum(
        F.pow(decay, 7 - weekday), decay**7, floor((days + weekday) / 7)
    )
    week = week.withColumn("mean_day", daily_mean).withColumn(
        "even_clicks", col("mean_day") * weekday_weight / 24
    )
    hour_start = timestamp_seconds((hour.cast("long") + start_hour) * 3600).alias(
        "hour_start"
    )
    return week.select(
        "publisher_id",
        hour_start,
        "actual_clicks",
        _expected_clicks().alias("forecast"),
    )


def _active_days(history: DataFrame) -> DataFrame:
    """Return the number of `days` each publisher has been active, ignoring early outlier clicks."""
    window = Window.partitionBy("publisher_id")
    running_total = F.sum("clicks").over(window.orderBy(desc("age")))
    total = F.sum("clicks").over(window)
    active = history.withColumn(
        "active", running_total >= _OUTLIER_FRACTION * total
    ).filter("active")
    return active.groupBy("publisher_id").agg(F.max("age").alias("days"))


def _geometric_sum(first_term: Column, ratio: float, n_terms: Column) -> Column:
    """Sum a geometric series, giving the total decay weight of evenly spaced days."""
    return first_term * (1 - F.pow(ratio, n_terms)) / (1 - ratio)


def _sum_over_partition(name: str, *keys: str) -> Column:
    return F.sum(name).over(Window.partitionBy(*keys))


def _expected_clicks() -> Column:
    weekday_clicks, uniform_clicks = (
        _sum_over_partition(name, "weekday") + _PRIOR_CLICKS_ALL
        for name in ("clicks", "even_clicks")
    )
    global_hour_clicks = (
        _sum_over_partition("clicks", "time_of_day") + _PRIOR_CLICKS_ALL / 24
    )
    global_share = global_hour_clicks / (col("all_clicks") + _PRIOR_CLICKS_ALL)
    publisher_hour_clicks = (
        _sum_over_partition("clicks", "publisher_id", "time_of_day")
        + _PRIOR_CLICKS_PUBLISHER * global_share
    )
    publisher_share = publisher_hour_clicks / (
        _sum_over_partition("clicks", "publisher_id") + _PRIOR_CLICKS_PUBLISHER
    )
    return col("mean_day") * weekday_clicks / uniform_clicks * publisher_share
