"""Reserving methods that build on the chain ladder.

Each method scans its triangle more than once, so pass a stored triangle or the result of `materialise_triangle`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero
from claimladder.operators import chain_ladder
from claimladder.operators.chain_ladder import (
    Axes,
    latest_diagonal,
    weighted_factors,
    with_factors,
)
from claimladder.operators.joins import union_by_name

QUARTERLY_PAID = Axes("accident_quarter", "dev_quarter", "paid_to_date")
REPORTED_COUNTS = Axes(value="n_reported")

NORMAL_QUANTILE_975 = 1.96


def segment_ultimates(triangles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Project each segment with its own volume-weighted factors; `ibnr` is ultimate loss minus latest incurred."""
    ultimate = chain_ladder.projected_ultimate()
    return with_factors(
        latest_diagonal(triangles, by), weighted_factors(triangles, by), by
    ).select(
        *by,
        "accident_year",
        "dev_year",
        F.col("incurred_amount").alias("latest_incurred"),
        "cumulative_ldf",
        ultimate.alias("ultimate_loss"),
        F.round(ultimate - F.col("incurred_amount"), 2).alias("ibnr"),
    )


def quarterly_paid_ultimates(triangle: DataFrame) -> DataFrame:
    """Project ultimate losses for each accident quarter from paid losses only, ignoring case reserves."""
    latest = latest_diagonal(triangle, ["accident_quarter"], "dev_quarter")
    return with_factors(
        latest, weighted_factors(triangle, axes=QUARTERLY_PAID), axes=QUARTERLY_PAID
    ).selectExpr(
        "accident_quarter",
        "dev_quarter",
        "paid_to_date AS latest_paid",
        "cumulative_ldf",
        "paid_to_date * cumulative_ldf AS ultimate_loss",
    )


def ultimate_claim_counts(triangle: DataFrame) -> DataFrame:
    """Project reported claim counts to ultimate, to account for claims incurred but not reported (IBNR)."""
    return with_factors(
        triangle, weighted_factors(triangle, axes=REPORTED_COUNTS), axes=REPORTED_COUNTS
    ).selectExpr(
        *triangle.columns,
        "cumulative_ldf",
        "n_reported * cumulative_ldf AS ultimate_claims",
    )


def backtest(triangle: DataFrame) -> DataFrame:
    """Refit the chain ladder as of each year end and compare its predictions with actual incurred losses."""
    last_year = F.max("valuation_year").over(Window.partitionBy())
    training_cells = triangle.withColumn("_last_year", last_year).withColumn(
        "fitted_in", F.explode(F.sequence("valuation_year", "_last_year"))
    )
    next_year_window = (
        Window.partitionBy("accident_year").orderBy("valuation_year").rangeBetween(1, 1)
    )
    cells = triangle.withColumns(
        {
            "fitted_in": F.col("valuation_year"),
            "actual_next": F.max("incurred_amount").over(next_year_window),
        }
    )
    return with_factors(
        cells, chain_ladder.mean_factors(training_cells, ["fitted_in"]), ["fitted_in"]
    ).selectExpr(
        "accident_year",
        "valuation_year",
        "dev_year",
        "incurred_amount",
        "incurred_amount * ldf AS predicted_next",
        "incurred_amount * cumulative_ldf AS ultimate_loss",
        "actual_next",
        "try_divide(actual_next, incurred_amount * ldf) AS actual_to_expected",
    )


def bornhuetter_ferguson(triangle: DataFrame, premium: DataFrame) -> DataFrame:
    """Estimate each accident year's ultimate as incurred losses plus the undeveloped share of expected losses.

    The expected loss ratio is the Cape Cod estimate: total incurred losses divided by total used-up premium.
    Years without a positive premium are excluded.
    """
    portfolio_window = Window.partitionBy()
    used_premium = F.sum(F.col("earned_premium") / F.col("cumulative_ldf")).over(
        portfolio_window
    )
    return (
        chain_ladder.diagonal_with_factors(triangle)
        .join(F.broadcast(premium.filter("earned_premium > 0")), "accident_year")
        .withColumn(
            "expected_loss_ratio",
            F.sum("incurred_amount").over(portfolio_window) / used_premium,
        )
        .selectExpr(
            "accident_year",
            "earned_premium",
            "incurred_amount AS latest_incurred",
            "cumulative_ldf",
            "expected_loss_ratio",
            "incurred_amount + earned_premium * expected_loss_ratio * (1 - 1 / cumulative_ldf) AS ultimate_loss",
        )
    )


def step_variances(pairs: DataFrame) -> DataFrame:
    """Compute `n_pairs`, `volume`, the volume-weighted `ldf` and Mack's `variance` parameter per development step.

    A step with a single pair has no sample variance, so it is extrapolated from the previous two steps
    (Mack, 1993). Those may also be extrapolated, so the steps must be processed in order.
    """
    step_window = Window.partitionBy("dev_year_from")
    step_stats = (
        pairs.withColumn(
            "ldf",
            F.sum("value_to").over(step_window) / F.sum("value_from").over(step_window),
        )
        .groupBy("dev_year_from")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("value_from").alias("volume"),
            F.max("ldf").alias("ldf"),
            F.expr(
                "try_divide(sum(value_from * pow(link_ratio - ldf, 2)), count(*) - 1) AS variance"
            ),
        )
    )
    step_history = F.collect_list(F.struct("dev_year_from", "variance")).over(
        Window.orderBy("dev_year_from")
    )
    variance_by_step = F.aggregate(
        F.array_sort("_so_far"), F.create_map().cast("map<int,double>"), _add_variance
    )
    steps = step_stats.withColumn("_so_far", step_history)
    return steps.withColumn("variance", variance_by_step[F.col("dev_year_from")]).drop(
        "_so_far"
    )


def _add_variance(known: Column, step: Column) -> Column:
    lag1_var = F.try_element_at(known, step.dev_year_from - 1)
    lag2_var = F.try_element_at(known, step.dev_year_from - 2)
    extrapolated = F.when(
        (lag1_var > 0) & (lag2_var > 0),
        F.least(lag1_var * lag1_var / lag2_var, lag1_var, lag2_var),
    )
    return F.map_concat(
        known,
        F.create_map(
            step.dev_year_from, F.coalesce(step.variance, extrapolated, F.lit(0.0))
        ),
    )


def mack_standard_error(triangle: DataFrame) -> DataFrame:
    """Compute each accident year's volume-weighted ultimate, Mack standard error and 95% interval.

    For ultimate U, the mean squared error is U * process + U^2 * estimation, where both terms are sums over the
    remaining development steps. Accident years are unioned with the steps so one window computes all the sums.
    """
    steps = step_variances(chain_ladder.link_pairs(triangle)).withColumnRenamed(
        "dev_year_from", "dev_year"
    )
    diagonal = latest_diagonal(triangle).filter("incurred_amount > 0")
    remaining_window = Window.orderBy(F.desc("dev_year"))
    relative_variance = F.col("variance") / F.col("ldf") ** 2
    ultimate = F.col("ultimate_loss")
    stderr = F.col("standard_error")
    return (
        union_by_name([steps, diagonal])
        .withColumn(
            "to_ultimate",
            F.coalesce(F.product("ldf").over(remaining_window), F.lit(1.0)),
        )
        .select(
            "accident_year",
            F.col("incurred_amount").alias("latest_incurred"),
            (F.col("incurred_amount") * F.col("to_ultimate")).alias("ultimate_loss"),
            coalesce_zero(
                F.sum(relative_variance * F.col("to_ultimate")).over(remaining_window)
            ).alias("process"),
            coalesce_zero(
                F.sum(relative_variance / F.col("volume")).over(remaining_window)
            ).alias("estimation"),
        )
        .filter("accident_year IS NOT NULL")
        .withColumn(
            "standard_error",
            F.sqrt(ultimate * F.col("process") + ultimate**2 * F.col("estimation")),
        )
        .drop("process", "estimation")
        .withColumns(
            {
                "lower_95": ultimate - NORMAL_QUANTILE_975 * stderr,
                "upper_95": ultimate + NORMAL_QUANTILE_975 * stderr,
            }
        )
    )


def tail_ultimates(triangle: DataFrame, tail_steps: int = 100) -> DataFrame:
    """Extend the volume-weighted ultimates beyond the last development age with an exponential decay tail factor.

    Regress ln(ldf - 1) on the development step, using steps with ldf > 1. The tail factor is 1 unless the fitted
    slope is negative.
    """
    factors = weighted_factors(triangle)
    log_excess = F.when(F.col("ldf") > 1, F.ln(F.col("ldf") - 1))
    model = factors.agg(
        F.count(log_excess).alias("n_steps"),
        F.regr_intercept(log_excess, "dev_year_from").alias("intercept"),
        F.regr_slope(log_excess, "dev_year_from").alias("slope"),
        F.max("dev_year_from").alias("last_step"),
    )
    future_steps = F.sequence(F.col("last_step") + 1, F.col("last_step") + tail_steps)
    intercept = F.col("intercept")
    slope = F.col("slope")
    tail = F.aggregate(
        future_steps,
        F.lit(1.0),
        lambda acc, step: acc * (1 + F.exp(intercept + slope * step)),
    )
    fit = model.select(
        F.struct(
            "n_steps",
            intercept,
            slope,
            F.when(slope < 0, tail).otherwise(1).alias("tail_factor"),
        )
    )
    return (
        with_factors(latest_diagonal(triangle), factors)
        .withColumn("fit", fit.scalar())
        .selectExpr(
            "accident_year",
            "fit.*",
            "incurred_amount AS latest_incurred",
            "incurred_amount * fit.tail_factor * cumulative_ldf AS ultimate_loss",
        )
    )
