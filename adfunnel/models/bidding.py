"""Estimate the bid elasticity of clicks and recommend bids that increase qualified applications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    lit,
    log,
    to_date,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from adfunnel.functions.measures import (
    clamp,
    count_track,
    is_finite,
    is_track,
    sum_columns,
)
from adfunnel.operators.events import stored_clicks, stored_events
from adfunnel.operators.job_lookup import job_attributes
from adfunnel.operators.keyed import join_lookup
from adfunnel.schemas import CLICK, QUALIFIED
from adfunnel.scratch import materialize

_VARIANCE_EPSILON = 1e-12

# Fitted elasticities are clamped to this range; its midpoint is the default when there is no fit.
_ELASTICITY_RANGE = (0.1, 0.9)
# Prior strength: the click count at which the observed rate and the prior rate have equal weight.
_PRIOR_CLICKS = 100
# Maximum factor by which a bid is raised or lowered, before rescaling to the budget.
_MAX_STEP = 1.5


def _is_paid_click() -> Column:
    return is_track(CLICK) & is_finite("bid") & (col("bid") > 0)


def _with_category(df: DataFrame, jobs: DataFrame) -> DataFrame:
    return join_lookup(df, job_attributes(jobs, "category"), ["job_id"])


def fit_click_response(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fit a least-squares regression per category of each job's log daily clicks on its log daily mean bid."""
    paid_clicks = stored_clicks(tracking.filter(_is_paid_click()))
    job_days = paid_clicks.groupBy("job_id", to_date("ts")).agg(
        log(avg("bid")).alias("x"), log(count("*")).alias("y")
    )
    x_variance = var_pop("x")
    y_variance = var_pop("y")
    covariance = covar_pop("x", "y")
    slope = when(x_variance >= _VARIANCE_EPSILON, try_divide(covariance, x_variance))
    return (
        _with_category(job_days, jobs)
        .dropna(subset="category")
        .groupBy("category")
        .agg(
            count("*").alias("observations"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            when(
                y_variance >= _VARIANCE_EPSILON,
                try_divide(slope * covariance, y_variance),
            ).alias("r_squared"),
        )
    )


def recommend_bids(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Recommend a bid per campaign and publisher to increase qualified applications at the same expected spend.

    If clicks follow a power law in the bid, the optimal bids for a fixed budget are proportional to qualified
    applications per click. Bids take a capped step towards that optimum and are then rescaled to the campaign's spend.
    """

    def campaign_sum(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("campaign_id"))

    clicks, bid, rate, elasticity = map(
        col, ("clicks", "current_bid", "qualified_per_click", "elasticity")
    )
    spend = col("current_spend")
    qualified = col("current_qualified")
    factor = col("factor")
    relative_efficiency = rate / bid * campaign_sum(spend) / campaign_sum(qualified)
    return (
        _placement_yields(tracking, jobs)
        .withColumns(
            {"current_spend": clicks * bid, "current_qualified": clicks * rate}
        )
        .withColumn(
            "elasticity", campaign_sum(elasticity * clicks) / campaign_sum(clicks)
        )
        .withColumn("factor", clamp(relative_efficiency, 1 / _MAX_STEP, _MAX_STEP))
        .withColumn(
            "overspend",
            campaign_sum(spend * factor ** (1 + elasticity)) / campaign_sum(spend),
        )
        .withColumn("factor", factor / col("overspend") ** (1 / (1 + elasticity)))
        .select(
            "campaign_id",
            "publisher_id",
            clicks,
            rate,
            elasticity,
            bid,
            (bid * factor).alias("recommended_bid"),
            spend,
            (spend * factor ** (1 + elasticity)).alias("expected_spend"),
            qualified,
            (qualified * factor**elasticity).alias("expected_qualified"),
        )
    )


def _shrunk_rate(qualified: Column, clicks: Column, prior_rate: Column) -> Column:
    return (qualified + _PRIOR_CLICKS * prior_rate) / (clicks + _PRIOR_CLICKS)


def _placement_yields(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the current bid, elasticity and qualified rate for each campaign and publisher with paid clicks.

    The current bid is a geometric mean, which is robust to a single mistyped bid. The rate is shrunk towards a prior
    based on the overall rates of the publisher and the job categories.
    """
    per_job = (
        stored_events(tracking, [CLICK, QUALIFIED])
        .groupBy("campaign_id", "publisher_id", "job_id")
        .agg(
            count_track(CLICK),
            count_track(QUALIFIED),
            count_if(_is_paid_click()).alias("paid"),
            F.sum(when(_is_paid_click(), log("bid"))).alias("log_bids"),
        )
    )
    per_category = materialize(
        _with_category(per_job, jobs)
        .groupBy("campaign_id", "publisher_id", "category")
        .agg(*sum_columns("clicks", "qualified", "paid", "log_bids"))
    )
    clicks = F.sum("clicks")
    qualified = F.sum("qualified")
    global_rate = lit(
        per_category.select(
            (zeroifnull(qualified) + 1) / (zeroifnull(clicks) + 2)
        ).first()[0]
    )
    enriched = join_lookup(
        per_category,
        fit_click_response(tracking, jobs).select("category", "slope"),
        ["category"],
    )
    for key in ("publisher_id", "category"):
        lifts = per_category.groupBy(key).agg(
            (_shrunk_rate(qualified, clicks, global_rate) / global_rate).alias(
                f"{key}_lift"
            )
        )
        enriched = join_lookup(enriched, lifts, [key])
    prior_rate = (
        global_rate * col("publisher_id_lift") * coalesce("category_lift", lit(1.0))
    )
    elasticity = clamp(
        coalesce("slope", lit(sum(_ELASTICITY_RANGE) / 2)), *_ELASTICITY_RANGE
    )

    def click_weighted_avg(value: Column) -> Column:
        return try_divide(F.sum(value * col("clicks")), clicks)

    return (
        enriched.groupBy("campaign_id", "publisher_id")
        .agg(
            clicks.alias("clicks"),
            exp(try_divide(F.sum("log_bids"), F.sum("paid"))).alias("current_bid"),
            _shrunk_rate(qualified, clicks, click_weighted_avg(prior_rate)).alias(
                "qualified_per_click"
            ),
            click_weighted_avg(elasticity).alias("elasticity"),
        )
        .dropna(subset="current_bid")
    )
