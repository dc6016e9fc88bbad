"""Break down the change in each accident year's ultimate loss between consecutive closes by cause."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import coalesce_zero
from claimladder.functions.dates import date_literal
from claimladder.functions.money import from_cents, to_cents
from claimladder.jobs.feeds import FEEDS, list_batch_months
from claimladder.jobs.restating import CORRECTED, MOVED, NEW, ledger_by_batch
from claimladder.operators import chain_ladder, ledger, triangles
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import union_by_name

_EFFECT_COLUMNS = (
    "new_claims_effect",
    "corrections_effect",
    "payments_effect",
    "reserves_effect",
)


def _compute_ultimates_by_close(
    entries: DataFrame, n_closes: int, calendar: Calendar
) -> DataFrame:
    """Refit the chain ladder and project ultimates at every close, including close 0 (before the first batch)."""
    group_cols = ["close"]
    entries_by_close = entries.withColumn(
        "close", F.explode(F.sequence("close", F.lit(n_closes)))
    )
    triangle = chain_ladder.materialise_triangle(
        triangles.incurred_triangle(
            ledger.cohort_totals(entries_by_close, group_cols), calendar, group_cols
        ),
        group_cols,
    )
    factors = chain_ladder.mean_factors(triangle, group_cols)
    latest = chain_ladder.with_factors(
        chain_ladder.latest_diagonal(triangle, group_cols), factors, group_cols
    )
    return latest.select(
        *group_cols,
        "accident_year",
        "cumulative_ldf",
        chain_ladder.projected_ultimate().alias("closing"),
    )


def _compute_incurred_changes(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Sum the changes in incurred losses at the last closed year end by close, accident year and cause, in cents."""
    year = calendar.last_closed_year
    incurred = ledger.incurred_at_year_end(year)
    paid = F.when(F.year("month") <= year, F.col("paid_cents")).otherwise(0)
    cause_amounts = [
        (NEW, incurred),
        (CORRECTED, incurred),
        (MOVED, paid),
        (MOVED, incurred - paid),
    ]
    changes = (
        F.sum(F.when(F.col("cause") == cause, cents)) for cause, cents in cause_amounts
    )
    grouped = entries.groupBy("close", F.year("accident_month").alias("accident_year"))
    return grouped.agg(
        *(cents.alias(name) for cents, name in zip(changes, _EFFECT_COLUMNS))
    )


def ultimate_movement(spark: SparkSession, source: str) -> DataFrame:
    """Split each close's change in ultimate losses into new claims, corrections, payments, reserves and factors.

    A batch is applied in four steps: corrections to existing claims, payments, snapshots, and finally new claims with
    all their entries. A step's effect is its change in the year's incurred losses times the opening factor to
    ultimate. The residual, exact to the cent, is attributed to refitting the factors. All steps of all closes are
    computed in a single pass over the history.
    """
    book = Book.at(spark, source)
    months = list_batch_months(book, FEEDS)
    months_array = F.array(*map(date_literal, months)).cast("array<date>")
    batch_ledger = ledger_by_batch(
        book, months, book.calendar.decembers, with_start=True, by_cause=True
    )
    entries = batch_ledger.withColumn(
        "close",
        coalesce_zero(F.array_position(months_array, F.col("batch_month"))).cast("int"),
    )

    closing = _compute_ultimates_by_close(entries, len(months), book.calendar)
    opening = closing.withColumnsRenamed(
        {"closing": "opening", "cumulative_ldf": "factor"}
    )
    ultimates = (
        union_by_name([opening.withColumn("close", F.col("close") + 1), closing])
        .filter(F.col("close").between(1, len(months)))
        .groupBy("close", "accident_year")
        .agg(*(F.max(name).alias(name) for name in ("opening", "factor", "closing")))
        .fillna({"opening": 0.0, "factor": 1.0, "closing": 0.0})
    )

    def compute_effect(name: str) -> Column:
        return F.round(from_cents(coalesce_zero(name)) * F.col("factor"), 2)

    residual_cents = (
        to_cents("closing")
        - to_cents("opening")
        - sum(to_cents(compute_effect(name)) for name in _EFFECT_COLUMNS)
    )
    return ultimates.join(
        _compute_incurred_changes(entries, book.calendar),
        ["close", "accident_year"],
        "left",
    ).select(
        F.element_at(months_array, F.col("close")).alias("batch_month"),
        "accident_year",
        F.col("opening").alias("opening_ultimate"),
        *(compute_effect(name).alias(name) for name in _EFFECT_COLUMNS),
        from_cents(residual_cents).alias("factors_effect"),
        F.col("closing").alias("closing_ultimate"),
    )
