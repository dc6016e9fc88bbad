"""Experience rating: adjust each policyholder's expected frequency for their own claim count.

Counts are Poisson given a holder's risk, and risks are gamma with mean 1, so counts are negative binomial.
The gamma's `shape` measures homogeneity: the greater it is, the less credibility a holder's own experience gets.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.statistics import digamma, log_gamma
from claimladder.operators.portfolio import totals_by_holder
from claimladder.sources.scratch import materialized

SHAPE_RANGE = (0.01, 1000.0)

# Each grid search pass evaluates this many candidate shapes, and narrows the search range by that factor.
_GRID_SIZE = 48
_REFINEMENTS = 2


def _sum_by_shape(
    experience: DataFrame, shapes: np.ndarray, term: Column
) -> np.ndarray:
    """Sum a term over all holders, once for each candidate `shape`."""
    candidates = F.split(F.lit(",".join(map(str, shapes))), ",").cast("array<double>")
    exploded = experience.select("*", F.posexplode(candidates).alias("place", "shape"))
    totals = dict(
        exploded.groupBy("place").agg(F.sum(term * F.col("n_holders"))).collect()
    )
    return np.array([totals[idx] for idx in range(len(shapes))])


def fit_shape(holders: DataFrame) -> float:
    """Estimate the shape by maximum likelihood from each holder's `n_claims` and `expected_claims`.

    A coarse grid search locates the global maximum; finer grids then bracket the root of the log-likelihood gradient.
    """
    experience = materialized(
        holders.groupBy("n_claims", "expected_claims").agg(
            F.count("*").alias("n_holders")
        )
    )
    shape = F.col("shape")
    actual = F.col("n_claims")
    expected = F.col("expected_claims")
    shrinkage = F.log1p(expected / shape)
    log_likelihood = (
        log_gamma(actual + shape)
        - log_gamma(shape)
        - shape * shrinkage
        - actual * F.ln(shape + expected)
    )
    gradient = (
        digamma(actual + shape)
        - digamma(shape)
        - shrinkage
        + (expected - actual) / (shape + expected)
    )

    shapes = np.geomspace(*SHAPE_RANGE, _GRID_SIZE)
    best_idx = int(_sum_by_shape(experience, shapes, log_likelihood).argmax())
    low = shapes[max(best_idx - 1, 0)]
    high = shapes[min(best_idx + 1, _GRID_SIZE - 1)]
    for _ in range(_REFINEMENTS):
        shapes = np.geomspace(low, high, _GRID_SIZE)
        gradients = _sum_by_shape(experience, shapes, gradient)
        if gradients[0] <= 0 or gradients.min() > 0:
            return float(low if gradients[0] <= 0 else high)
        sign_change_idx = int((gradients <= 0).argmax())
        low, high = shapes[sign_change_idx - 1 : sign_change_idx + 1]
    gradient_low, gradient_high = gradients[sign_change_idx - 1 : sign_change_idx + 1]
    return float(low + (high - low) * gradient_low / (gradient_low - gradient_high))


def rate_holders(
    policies: DataFrame, exposure: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each exposed holder's claim count, expected count at the portfolio rate and rate `modifier`."""
    exposed = exposure.filter("earned_exposure > 0").select(
        "policy_number", "earned_exposure"
    )
    totals = totals_by_holder(
        policies, exposed, claims.selectExpr("policy_number", "1 AS n_claims")
    )
    holders = materialized(totals.filter("earned_exposure > 0").drop("n_policies"))
    rate = holders.agg(F.sum("n_claims") / F.sum("earned_exposure")).first()[0] or 0.0
    holders = holders.withColumn("expected_claims", F.col("earned_exposure") * rate)
    shape = fit_shape(holders) if rate else SHAPE_RANGE[1]
    modifier = (shape + F.col("n_claims")) / (shape + F.col("expected_claims"))
    return holders.withColumns({"shape": F.lit(shape), "modifier": modifier})


def experience_rating(spark: SparkSession, source: str) -> DataFrame:
    """Compute a credibility-weighted claim frequency modifier for each policyholder."""
    book = Book.at(spark, source)
    return rate_holders(book.policies, book.exposure, book.claims)
