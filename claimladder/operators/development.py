"""Claim-level development history at monthly and yearly grain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.dates import (
    development_month,
    development_year,
    in_months,
    month_index,
)
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents, reserve_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import detail_join, union_by_name
from claimladder.operators.ledger import claims_with_accident_month, paid_movements
from claimladder.operators.series import running_totals
from claimladder.sources.scratch import materialized, hash_row_position

_PAID_TO_DATE = {"paid_cents": "paid_to_date_cents"}


def _first_month_index(calendar: Calendar) -> Column:
    return F.greatest(month_index("accident_month"), F.lit(calendar.first_index))


def _accident_year() -> Column:
    return F.year("accident_month").alias("accident_year")


def claim_month_spine(claims: DataFrame, calendar: Calendar) -> DataFrame:
    """Generate one row per claim and calendar month from the accident month onward, without a shuffle."""
    first_index = _first_month_index(calendar)
    last_index = F.lit(calendar.last_index())
    return (
        claims_with_accident_month(claims)
        .filter(first_index <= last_index)
        .withColumn("month_index", F.explode(F.sequence(first_index, last_index)))
        .join(calendar.by_index("valuation_month"), "month_index")
        .select("claim_id", _accident_year(), "accident_month", "valuation_month")
    )


def _paid_changes(
    claims: DataFrame, payments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return paid totals for each claim's first month and every later month with payments.

    The accident month is forward-filled from the claim's opening row. Payments left without an accident
    month belong to an unknown claim or predate the accident, and are dropped.
    """
    opening_rows = claims_with_accident_month(claims).select(
        "*", _first_month_index(calendar).alias("month_index")
    )
    payment_rows = paid_movements(payments, calendar).withColumn(
        "month_index", month_index("month")
    )
    fill_window = (
        Window.partitionBy("claim_id")
        .orderBy("month_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name([opening_rows, payment_rows])
        .groupBy("claim_id", "month_index")
        .agg(
            F.max("accident_month").alias("accident_month"),
            coalesce_zero(F.sum("paid_cents")).alias("paid_cents"),
        )
        .withColumn("accident_month", F.max("accident_month").over(fill_window))
        .filter(all_not_null("accident_month"))
    )


def cumulative_paid(
    claims: DataFrame, payments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the claim-month spine with monthly inflation-adjusted payments and their running total."""
    paid_changes = _paid_changes(claims, payments, calendar)
    return (
        running_totals(
            paid_changes,
            ["claim_id"],
            "month_index",
            calendar.last_index(),
            _PAID_TO_DATE,
        )
        .join(calendar.by_index("valuation_month"), "month_index")
        .select(
            "claim_id",
            _accident_year(),
            "accident_month",
            "valuation_month",
            from_cents("paid_cents").alias("paid_in_month"),
            from_cents("paid_to_date_cents").alias("paid_to_date"),
        )
    )


def monthly_paid(
    claims: DataFrame, payments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the claim-month spine with monthly inflation-adjusted payments, or 0 for months with none."""
    return cumulative_paid(claims, payments, calendar).drop("paid_to_date")


def development_axes(paid_df: DataFrame) -> DataFrame:
    """Add development month, year and quarter columns to the output of `cumulative_paid`."""
    dev_month = development_month("accident_month", "valuation_month")
    return paid_df.select(
        "claim_id",
        "accident_year",
        "accident_month",
        "valuation_month",
        F.year("valuation_month").alias("valuation_year"),
        dev_month.alias("development_month"),
        development_year("accident_year", F.year("valuation_month")).alias(
            "development_year"
        ),
        (dev_month / 3).alias("development_quarter"),
        "paid_in_month",
        "paid_to_date",
    )


def claim_incurred(
    claims: DataFrame, payments: DataFrame, reserves: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute year-end incurred per claim: one row per December snapshot, or one zero-reserve row if there is none.

    If a claim has multiple snapshots in the same December, its paid amount is repeated on each row.
    """
    yearly_changes = (
        _paid_changes(claims, payments, calendar)
        .groupBy(
            "claim_id",
            "accident_month",
            F.floor(F.col("month_index") / 12).cast("int").alias("valuation_year"),
        )
        .agg(*sum_columns("paid_cents"))
    )
    yearly_paid = running_totals(
        yearly_changes,
        ["claim_id"],
        "valuation_year",
        calendar.last_closed_year,
        _PAID_TO_DATE,
    )
    year_end_paid = yearly_paid.filter(
        F.col("valuation_year").isin(calendar.closed_years)
    )
    december_reserves = reserves.filter(
        all_not_null("claim_id") & in_months("valuation_date", calendar.decembers)
    )
    valuation_year = F.year("valuation_date").alias("valuation_year")
    snapshots = materialized(
        december_reserves.select(
            "claim_id", valuation_year, reserve_cents().alias("cents")
        )
    )
    snapshots_with_position = snapshots.withColumn("position", hash_row_position())
    joined_df = detail_join(
        year_end_paid,
        snapshots_with_position,
        ["claim_id", "valuation_year"],
        spread_by=["position"],
    )
    return joined_df.select(
        "claim_id",
        _accident_year(),
        "valuation_year",
        (F.col("valuation_year") * 12 + 11 - month_index("accident_month"))
        .cast("long")
        .alias("dev_month"),
        from_cents("paid_to_date_cents").alias("paid_to_date"),
        from_cents(coalesce_zero("cents")).alias("reserve_amount"),
        from_cents(F.col("paid_to_date_cents") + coalesce_zero("cents")).alias(
            "incurred_amount"
        ),
    )
