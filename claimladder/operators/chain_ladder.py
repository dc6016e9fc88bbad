"""Chain ladder method: link ratios, development factors and ultimate losses.

All functions operate on triangles, whose size per segment depends only on the time span. `by` lists the
segment columns; each segment is fitted independently, and null is treated as a valid segment value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.operators.joins import null_safe_join
from claimladder.sources.scratch import checkpointed


@dataclass(frozen=True)
class Axes:
    """Column names for a triangle's origin period, development age and cumulative value."""

    origin: str = "accident_year"
    age: str = "dev_year"
    value: str = "incurred_amount"

    @property
    def age_from(self) -> str:
        return f"{self.age}_from"

    @property
    def age_to(self) -> str:
        return f"{self.age}_to"


YEARLY_INCURRED = Axes()


def repartition_by_segment(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition a stored triangle by segment so that fitting it needs no further shuffles."""
    return triangle.repartition(*by) if by else triangle.coalesce(1)


def materialise_triangle(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Checkpoint a triangle to avoid recomputation, since it is read both to fit and to apply the factors."""
    return repartition_by_segment(checkpointed(triangle), by)


def link_pairs(
    triangle: DataFrame, by: Sequence[str] = (), axes: Axes = YEARLY_INCURRED
) -> DataFrame:
    """Pair cells at consecutive ages of the same origin and compute link ratios where both values are positive."""
    origin_window = Window.partitionBy(*by, axes.origin).orderBy(axes.age)
    return (
        triangle.select(
            *by,
            axes.origin,
            F.col(axes.age).alias(axes.age_from),
            F.lead(axes.age).over(origin_window).alias(axes.age_to),
            F.col(axes.value).alias("value_from"),
            F.lead(axes.value).over(origin_window).alias("value_to"),
        )
        .filter(
            f"{axes.age_to} = {axes.age_from} + 1 AND value_from > 0 AND value_to > 0"
        )
        .withColumn("link_ratio", F.try_divide("value_to", "value_from"))
    )


def average_ldf(
    pairs: DataFrame, by: Sequence[str] = (), axes: Axes = YEARLY_INCURRED
) -> DataFrame:
    """Compute each step's loss development factor (LDF) as the simple average of its link ratios."""
    return pairs.groupBy(*by, axes.age_from, axes.age_to).agg(
        F.avg("link_ratio").alias("ldf")
    )


def volume_weighted_ldf(
    pairs: DataFrame, by: Sequence[str] = (), axes: Axes = YEARLY_INCURRED
) -> DataFrame:
    """Compute each step's LDF as the average of its link ratios, weighted by their starting amounts."""
    return pairs.groupBy(*by, axes.age_from, axes.age_to).agg(
        F.expr("sum(value_to) / sum(value_from) AS ldf")
    )


def cumulative_ldf(
    factors: DataFrame, by: Sequence[str] = (), axes: Axes = YEARLY_INCURRED
) -> DataFrame:
    """Add the cumulative product of the factors from the first step onward: 2, 3, 5 give 2, 6, 30."""
    cumulative_window = Window.partitionBy(*by).orderBy(axes.age_from)
    return factors.withColumn(
        "cumulative_ldf", F.product("ldf").over(cumulative_window)
    )


def cumulative_ldf_to_ultimate(
    factors: DataFrame, by: Sequence[str] = (), axes: Axes = YEARLY_INCURRED
) -> DataFrame:
    """Add age-to-ultimate factors as a reverse cumulative product: 2, 3, 5 give 30, 15, 5."""
    reverse_window = Window.partitionBy(*by).orderBy(F.desc(axes.age_from))
    return factors.withColumn("cumulative_ldf", F.product("ldf").over(reverse_window))


def running_factors(triangle: DataFrame) -> DataFrame:
    """Compute simple-average LDFs and their running product, as used by the standard marts."""
    return cumulative_ldf(average_ldf(link_pairs(triangle)))


def mean_factors(triangle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute simple-average LDFs and their age-to-ultimate factors."""
    return cumulative_ldf_to_ultimate(average_ldf(link_pairs(triangle, by), by), by)


def weighted_factors(
    triangle: DataFrame, by: Sequence[str] = (), axes: Axes = YEARLY_INCURRED
) -> DataFrame:
    """Compute volume-weighted LDFs and their age-to-ultimate factors."""
    return cumulative_ldf_to_ultimate(
        volume_weighted_ldf(link_pairs(triangle, by, axes), by, axes), by, axes
    )


def latest_diagonal(
    triangle: DataFrame,
    by: Sequence[str] = (),
    valuation_column: str = "valuation_year",
) -> DataFrame:
    """Return the cells at the latest valuation, either overall or per segment."""
    latest_valuation = F.max(valuation_column).over(Window.partitionBy(*by))
    return (
        triangle.withColumn("_latest", latest_valuation)
        .filter(F.col(valuation_column) == F.col("_latest"))
        .drop("_latest")
    )


def with_factors(
    cells: DataFrame,
    factors: DataFrame,
    by: Sequence[str] = (),
    axes: Axes = YEARLY_INCURRED,
) -> DataFrame:
    """Add the unrounded `ldf` and `cumulative_ldf` for each cell's age; both default to 1 if the age has no factor."""
    factors_by_age = factors.select(
        *by, F.col(axes.age_from).alias(axes.age), "ldf", "cumulative_ldf"
    )
    if not by:
        factors_by_age = F.broadcast(
            factors_by_age
        )  # Small enough to broadcast: one row per age.
    return null_safe_join(cells, factors_by_age, [*by, axes.age]).fillna(
        1.0, ["ldf", "cumulative_ldf"]
    )


def projected_ultimate() -> Column:
    """Return the incurred amount multiplied by the cumulative LDF, rounded to the nearest cent."""
    return F.round(F.col("incurred_amount") * F.col("cumulative_ldf"), 2)


def ultimate_by_valuation(
    triangle: DataFrame, factors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Project every cell to ultimate using its unrounded factor, which is reported to four decimal places.

    Past valuations use factors fitted on the whole triangle, so this is not a backtest.
    """
    return with_factors(triangle, factors, by).select(
        *by,
        "accident_year",
        "valuation_year",
        "dev_year",
        F.col("incurred_amount").alias("latest_incurred"),
        F.round("cumulative_ldf", 4).alias("cumulative_ldf"),
        projected_ultimate().alias("ultimate_loss"),
    )


def ultimate_loss(
    triangle: DataFrame, factors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Project the latest diagonal to ultimate, returning one row per accident year. No tail factor is applied."""
    return ultimate_by_valuation(latest_diagonal(triangle, by), factors, by)


def diagonal_with_factors(triangle: DataFrame) -> DataFrame:
    """Return the latest diagonal with the standard chain ladder's unrounded age-to-ultimate factors."""
    return with_factors(latest_diagonal(triangle), mean_factors(triangle))
