"""Estimate the predictive distribution of future payments by simulating Mack's model on the yearly paid triangle.

Each simulation first draws one set of development factors from their estimation error and uses it for all
accident years; that is parameter risk, and it is why years do not diversify fully. It then develops each
year step by step with independent noise, which is process risk. Draws are log-normal with Mack's means and
variances, so cumulative payments stay positive and the distribution is right-skewed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import sum_columns
from claimladder.functions.statistics import random_normal
from claimladder.operators.chain_ladder import Axes, latest_diagonal, link_pairs
from claimladder.operators.reserving import step_variances
from claimladder.plans.reserving import materialise_incurred_triangle
from claimladder.sources.scratch import checkpointed

N_SIMULATIONS = 10_000
QUANTILES = {
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p995": 0.995,
}

_STEP_COLUMNS = ("dev_year_from", "ldf", "variance", "volume")
_TAIL_STEP = 2**31 - 1


def fit_mack_parameters(triangle: DataFrame, first_complete_year: int) -> DataFrame:
    """Estimate Mack's parameters for each paid development step, plus a tail step.

    Accident years that began before the calendar lack their first payments and are excluded from the fit. The tail
    pays out the outstanding reserves of years beyond the last step, and reuses that step's variance.
    """
    complete = triangle.filter(F.col("accident_year") >= first_complete_year)
    steps = checkpointed(
        step_variances(link_pairs(complete, axes=Axes(value="paid_to_date"))).select(
            *_STEP_COLUMNS
        )
    )
    tail = (
        latest_diagonal(triangle)
        .withColumn("last", steps.agg(F.max(F.struct(*_STEP_COLUMNS))).scalar())
        .filter("paid_to_date > 0 AND dev_year > nvl(last.dev_year_from, 0)")
        .selectExpr(
            f"{_TAIL_STEP} AS dev_year_from",
            "sum(incurred_amount) / sum(paid_to_date) AS ldf",
            "nvl(max(last.variance), 0) AS variance",
            "sum(paid_to_date) AS volume",
        )
    )
    return steps.unionByName(tail.filter("ldf > 1"))


def _log_normal(mean: Column, variance: Column, draw: Column) -> Column:
    log_variance = F.log1p(variance / (mean * mean))
    return mean * F.exp(F.sqrt(log_variance) * draw - log_variance / 2)


def simulate_payments(
    triangle: DataFrame, steps: DataFrame, n_simulations: int, seed: int = 0
) -> DataFrame:
    """Return `future_paid` and its `expected_paid` under the sampled factors, per `simulation` and accident year.

    A year with no payments to date cannot be developed, and is assumed to pay its booked reserve.
    """

    def with_sampled_factor(step: Column) -> Column:
        draw = random_normal(f"factor {seed}", "simulation", step.dev_year_from)
        return step.withField(
            "ldf", _log_normal(step.ldf, step.variance / step.volume, draw)
        )

    def apply_step(acc: Column, step: Column) -> Column:
        draw = random_normal(
            f"process {seed}", "simulation", "accident_year", step.dev_year_from
        )
        paid = F.greatest(
            _log_normal(acc.paid * step.ldf, acc.paid * step.variance, draw),
            F.lit(0.01),
        )
        return F.struct(paid.alias("paid"), (acc.expected * step.ldf).alias("expected"))

    year_struct = F.struct(
        "accident_year", "dev_year", "paid_to_date", "reserve_amount"
    )
    latest_paid = F.col("paid_to_date")
    future_steps = F.filter(
        "steps", lambda step: step.dev_year_from >= F.col("dev_year")
    )
    outcome = F.aggregate(
        future_steps,
        F.struct(latest_paid.alias("paid"), latest_paid.alias("expected")),
        apply_step,
    )
    return (
        triangle.sparkSession.range(n_simulations)
        .select(
            F.col("id").alias("simulation"),
            steps.agg(F.array_sort(F.collect_list(F.struct(*_STEP_COLUMNS))))
            .scalar()
            .alias("steps"),
            latest_diagonal(triangle)
            .agg(F.collect_list(year_struct))
            .scalar()
            .alias("years"),
        )
        .withColumn("steps", F.transform("steps", with_sampled_factor))
        .select("simulation", "steps", F.inline("years"))
        .withColumn("outcome", F.when(latest_paid > 0, outcome))
        .selectExpr(
            "simulation",
            "accident_year",
            "paid_to_date AS latest_paid",
            "reserve_amount AS booked_reserve",
            "nvl(outcome.paid - paid_to_date, greatest(reserve_amount, 0)) AS future_paid",
            "nvl(outcome.expected - paid_to_date, greatest(reserve_amount, 0)) AS expected_paid",
        )
    )


def summarise(simulations: DataFrame) -> DataFrame:
    """Compute moments and quantiles of future payments per accident year, plus a total row with a null year."""
    paid = F.col("future_paid")
    expected = F.col("expected_paid")
    quantiles = F.percentile(paid, list(QUANTILES.values()))
    metrics = {
        "latest_paid": F.max("latest_paid"),
        "booked_reserve": F.max("booked_reserve"),
        "mean_future_paid": F.avg(paid),
        "std_future_paid": F.stddev(paid),
        "parameter_std": F.stddev(expected),
        "process_std": F.stddev(paid - expected),
        **{name: quantiles[idx] for idx, name in enumerate(QUANTILES)},
    }
    return (
        simulations.groupingSets(
            [["simulation", "accident_year"], ["simulation"]],
            "simulation",
            "accident_year",
        )
        .agg(
            *sum_columns(
                "latest_paid", "booked_reserve", "future_paid", "expected_paid"
            )
        )
        .groupBy("accident_year")
        .agg(
            F.count("*").alias("n_simulations"),
            *(F.round(value, 2).alias(name) for name, value in metrics.items()),
        )
    )


def stochastic_reserve_distribution(
    spark: SparkSession,
    source: str,
    *,
    n_simulations: int = N_SIMULATIONS,
    seed: int = 0,
) -> DataFrame:
    """Simulate the distribution of future payments up to the 99.5th percentile, per accident year and in total."""
    book = Book.at(spark, source)
    triangle = materialise_incurred_triangle(book)
    steps = fit_mack_parameters(
        triangle, first_complete_year=(book.calendar.first_index + 11) // 12
    )
    return summarise(simulate_payments(triangle, steps, n_simulations, seed))
