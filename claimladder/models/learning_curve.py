"""Calibrate the benchmark reserves' learning curve to settled claims."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import coalesce_zero
from claimladder.functions.dates import development_month, month_start
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import to_cents
from claimladder.operators.joins import union_by_name
from claimladder.operators.ledger import claims_with_accident_month
from claimladder.sources.schemas import LOSS_TYPES
from claimladder.sources.sizing import limit_partition_sizes

TAU_RANGE = (1.0, 120.0)
MIN_AGES = 3

_FIT_SCHEMA = pa.schema(
    {
        "loss_type": pa.string(),
        "n_observations": pa.int64(),
        "initial_share": pa.float64(),
        "tau": pa.float64(),
        "squared_error": pa.float64(),
    }
)


def recognition_by_age(
    claims: DataFrame, payments: DataFrame, reserves: DataFrame
) -> DataFrame:
    """Compute the `share` of settled claims' final cost that was recognised, per loss type and `age` in months.

    Only snapshots that are unique per claim and month are used. A claim is settled if the latest of them
    has a zero case reserve and its cumulative payments at that date are positive.
    """
    snapshots = (
        reserves.filter(all_not_null("claim_id", "valuation_date"))
        .groupBy("claim_id", month_start("valuation_date"))
        .agg(
            F.count("*").alias("n"),
            F.max("valuation_date").alias("day"),
            F.max("case_reserve_amount").alias("held"),
        )
        .filter("n = 1 AND held IS NOT NULL")
        .select("claim_id", "day", to_cents("held").alias("held"))
    )
    daily_paid = (
        payments.filter(all_not_null("claim_id", "payment_date"))
        .groupBy("claim_id", F.col("payment_date").alias("day"))
        .agg(F.sum(to_cents("payment_amount")).alias("paid"))
    )
    running_window = Window.partitionBy("claim_id").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_by_name([snapshots, daily_paid])
        .join(
            claims_with_accident_month(
                claims.filter(F.col("loss_type").isin(*LOSS_TYPES)), ["loss_type"]
            ),
            "claim_id",
        )
        .withColumns(
            {
                "paid": coalesce_zero(F.sum("paid").over(running_window)),
                "age": development_month("accident_month", "day"),
            }
        )
        .filter("held IS NOT NULL AND age >= 0")
        .withColumns(
            {
                "last_held": F.last("held").over(full_window),
                "cost": F.last("paid").over(full_window),
            }
        )
        .filter("last_held = 0 AND cost > 0")
        .groupBy("loss_type", "age")
        .agg(
            F.count("*").alias("n_observations"),
            F.expr("sum(held + paid) / sum(cost) AS share"),
        )
    )


def fit_exponential_curve(
    ages: np.ndarray, weights: np.ndarray, shares: np.ndarray
) -> tuple[float, float, float]:
    """Fit share = 1 - (1 - initial_share) * exp(-age / tau) and return both parameters and the squared error.

    For a given tau the optimal initial share has a closed form, so only tau needs a grid search: over its full range
    first, to locate the global minimum, and then on successively finer grids around the best value.
    """
    low, high = TAU_RANGE
    for _ in range(4):
        taus = np.geomspace(low, high, 1001)
        decay = np.exp(-ages / taus[:, None])
        sum_squares = np.maximum(decay**2 @ weights, np.finfo(float).tiny)
        unrecognised_share = (
            np.clip(decay @ (weights * (1 - shares)), 0, sum_squares) / sum_squares
        )
        errors = (shares - 1 + unrecognised_share[:, None] * decay) ** 2 @ weights
        best_idx = int(errors.argmin())
        low = taus[max(best_idx - 1, 0)]
        high = taus[min(best_idx + 1, len(taus) - 1)]
    return (
        float(1 - unrecognised_share[best_idx]),
        float(taus[best_idx]),
        float(errors[best_idx]),
    )


def fit_curves(recognition: DataFrame) -> DataFrame:
    """Fit a curve for each loss type with at least `MIN_AGES` ages. The input has at most one row per type and age."""
    with limit_partition_sizes(recognition.sparkSession):
        points = sorted(
            recognition.select("loss_type", "age", "n_observations", "share").collect()
        )
    fits = []
    for loss_type, rows in groupby(points, key=lambda row: row.loss_type):
        ages, counts, shares = np.array([row[1:] for row in rows]).T
        if len(ages) >= MIN_AGES:
            fits.append(
                dict(
                    zip(
                        _FIT_SCHEMA.names,
                        (
                            loss_type,
                            int(counts.sum()),
                            *fit_exponential_curve(ages, counts, shares),
                        ),
                    )
                )
            )
    return recognition.sparkSession.createDataFrame(
        pa.Table.from_pylist(fits, _FIT_SCHEMA)
    )


def reserve_curve_fit(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the initial share and time constant of adjusters' cost recognition for each loss type."""
    book = Book.at(spark, source)
    return fit_curves(recognition_by_age(book.claims, book.payments, book.reserves))
