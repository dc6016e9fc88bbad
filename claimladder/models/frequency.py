"""A Poisson regression of claim frequency on region and the macro flags."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import sum_columns
from claimladder.functions.keys import all_not_null
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import preaggregated_join
from claimladder.sources.schemas import CALENDAR_FLAGS, REGIONS
from claimladder.sources.warehouse import Warehouse

# The first region is the base level.
TERMS = ("base", *REGIONS[1:], *CALENDAR_FLAGS)

_TOTAL_COLUMNS = ("n_observations", "exposure", "n_claims")

# A fitted cell rate below this fraction of the overall rate is treated as tending to 0.
_ZERO_RATE_THRESHOLD = 1e-10


def build_rating_cells(
    policies: DataFrame, exposure: DataFrame, claims: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate exposed policy-months by region and flags into at most 64 rows of sufficient statistics."""
    exposed = exposure.filter("earned_exposure > 0").selectExpr(
        "policy_number",
        "trunc(date_month, 'month') AS month",
        "earned_exposure AS exposure",
        "0 AS n_claims",
    )
    accidents = claims.selectExpr(
        "policy_number",
        "trunc(accident_date, 'month') AS month",
        "0D AS exposure",
        "1 AS n_claims",
    )
    observations = (
        exposed.unionByName(accidents)
        .filter(all_not_null("policy_number"))
        .groupBy("policy_number", "month")
        .agg(*sum_columns("exposure", "n_claims"))
        .filter("exposure > 0")
        .join(
            calendar.lookup(
                month="date_month", **{flag: flag for flag in CALENDAR_FLAGS}
            ),
            "month",
        )
        .selectExpr(
            "policy_number",
            *CALENDAR_FLAGS,
            "1 AS n_observations",
            "exposure",
            "n_claims"
        )
    )
    regions = policies.filter(F.col("region").isin(*REGIONS)).select(
        "policy_number", "region"
    )
    with_region = preaggregated_join(
        observations, regions, "policy_number", _TOTAL_COLUMNS
    )
    return with_region.groupBy("region", *CALENDAR_FLAGS).agg(
        *sum_columns(*_TOTAL_COLUMNS)
    )


def _poisson_relativities(
    design: np.ndarray, exposure: np.ndarray, counts: np.ndarray
) -> np.ndarray | None:
    """Fit maximum likelihood relativities with Newton's method, or return None if the estimate diverges.

    A term with no claims has relativity 0, and its cells carry no information about the other terms. Solving by
    least squares keeps the step defined when terms are collinear or never apply.
    """
    if not counts.any():
        return None
    has_no_claims = design.any(axis=0) & (counts @ design == 0)
    is_informative = ~design[:, has_no_claims].any(axis=1)
    design = design[is_informative]
    exposure = exposure[is_informative]
    counts = counts[is_informative]
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = overall_log_rate = np.log(counts.sum() / exposure.sum())
    for _ in range(100):
        fitted = exposure * np.exp(design @ coefficients)
        step = np.linalg.lstsq(
            design.T @ (design * fitted[:, None]), design.T @ (counts - fitted)
        )[0]
        step_size = np.abs(step).max()
        coefficients += step / max(step_size, 1.0)
        if (design @ coefficients).min() < overall_log_rate + np.log(
            _ZERO_RATE_THRESHOLD
        ):
            break
        if step_size < 1e-9:
            return np.where(has_no_claims, 0.0, np.exp(coefficients))
    return None


def fit_frequency(cells: DataFrame) -> DataFrame:
    """Fit the model and return one row per term with its observation count, claim count and relativity."""
    rows = sorted(cells.collect())
    indicators = [
        [
            True,
            *(row.region == name for name in REGIONS[1:]),
            *(row[f] for f in CALENDAR_FLAGS),
        ]
        for row in rows
    ]
    design = np.array(indicators, dtype=np.int64).reshape(len(rows), len(TERMS))
    observations, counts = (
        np.array([row[name] for row in rows], np.int64)
        for name in ("n_observations", "n_claims")
    )
    relativities = _poisson_relativities(
        design, np.array([row.exposure for row in rows]), counts
    )
    terms = {
        "term": list(TERMS),
        "n_observations": observations @ design,
        "n_claims": counts @ design,
        "relativity": (
            pa.nulls(len(TERMS), pa.float64()) if relativities is None else relativities
        ),
    }
    return cells.sparkSession.createDataFrame(pa.table(terms)).coalesce(1)


def frequency_glm(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and store the base claim frequency and the relativities of regions and macro flags."""
    book = Book.at(spark, source)
    fitted = fit_frequency(
        build_rating_cells(book.policies, book.exposure, book.claims, book.calendar)
    )
    return Warehouse.open(spark, target, "frequency_glm").write_table(
        "frequency_relativities", fitted
    )
