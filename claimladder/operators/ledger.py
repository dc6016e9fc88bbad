"""Build the loss ledger: sparse, additive entries that are aggregated into every triangle.

A *movement* is a payment or a reserve balance for one claim in one month. Joining it to its claim produces
an *entry* with the columns `claim_id`, `accident_month`, `month`, `paid_cents`, `reserve_cents` and
`n_claims`; each claim also has one opening entry for the claim count. Entries can be summed in any order, at
any grain and with either sign, so triangles never need a row per claim and month, and a stored ledger can
be updated incrementally by adding deltas.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimladder.functions import sum_columns
from claimladder.functions.dates import in_months, month_index, month_start
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import reserve_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.enrich import index_payments
from claimladder.operators.joins import preaggregated_join

AMOUNTS = ("paid_cents", "reserve_cents")
MEASURES = (*AMOUNTS, "n_claims")


def paid_movements(
    payments: DataFrame, calendar: Calendar, keep: Sequence[str] = ()
) -> DataFrame:
    """Return inflation-adjusted movements for payments dated within the calendar."""
    return (
        index_payments(
            payments.filter(all_not_null("claim_id", "payment_amount")), calendar
        )
        .filter(all_not_null("inflation_factor"))
        .selectExpr(
            "claim_id",
            *keep,
            "payment_month AS month",
            "inflated_cents AS paid_cents",
            "0L AS reserve_cents",
        )
    )


def reserve_movements(
    reserves: DataFrame, months: Iterable[date], keep: Sequence[str] = ()
) -> DataFrame:
    """Return reserve movements for the given months, dropping zero balances such as those of closed claims."""
    return (
        reserves.filter(all_not_null("claim_id") & in_months("valuation_date", months))
        .select(
            "claim_id",
            *keep,
            month_start("valuation_date").alias("month"),
            F.expr("0L AS paid_cents"),
            reserve_cents().alias("reserve_cents"),
        )
        .filter("reserve_cents != 0")
    )


def build_movements(
    payments: DataFrame,
    reserves: DataFrame,
    calendar: Calendar,
    reserve_months: Iterable[date] | None = None,
) -> DataFrame:
    """Union all payment movements with the reserve movements for `reserve_months` (default: every December)."""
    months = calendar.decembers if reserve_months is None else reserve_months
    return paid_movements(payments, calendar).unionByName(
        reserve_movements(reserves, months)
    )


def closing_movements(
    payments: DataFrame, reserves: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the movements needed to value claims as of the calendar's last December."""
    return build_movements(payments, reserves, calendar, calendar.decembers[-1:])


def claims_with_accident_month(
    claims: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return claims.filter(all_not_null("accident_date")).select(
        "claim_id", *keep, month_start("accident_date").alias("accident_month")
    )


def opening_entries(claims: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one entry per claim that counts it in its accident month, even if it is unreported or unpaid."""
    return claims_with_accident_month(claims, keep).selectExpr(
        "*",
        "accident_month AS month",
        "0L AS paid_cents",
        "0L AS reserve_cents",
        "1L AS n_claims",
    )


def posted_entries(
    claims: DataFrame, movements: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Inner-join movements to claims, adding the `keep` columns and dropping movements before the accident month."""
    joined = preaggregated_join(
        movements, claims_with_accident_month(claims, keep), "claim_id", AMOUNTS
    )
    return joined.filter("month >= accident_month").selectExpr("*", "0L AS n_claims")


def entries(
    claims: DataFrame, movements: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return opening_entries(claims, keep).unionByName(
        posted_entries(claims, movements, keep)
    )


def cohort_totals(ledger: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the ledger by accident month and month, so each group's size depends only on the date range.

    Rows whose measures all net to zero are dropped, so an accident month with no remaining claims is omitted.
    """
    totals = ledger.groupBy(*group_cols, "accident_month", "month").agg(
        *sum_columns(*MEASURES)
    )
    return totals.filter(" OR ".join(f"{measure} != 0" for measure in MEASURES))


def incurred_at_year_end(year: Column | int) -> Column:
    """Return an entry's contribution, in cents, to incurred losses at the end of `year`."""
    months_to_year_end = F.lit(year) * 12 + 11 - month_index("month")
    return (
        F.when(months_to_year_end > 0, F.col("paid_cents"))
        .when(months_to_year_end == 0, F.col("paid_cents") + F.col("reserve_cents"))
        .otherwise(0)
    )


def closing_values(
    ledger: DataFrame, calendar: Calendar, group_cols: Sequence[str]
) -> DataFrame:
    """Sum `incurred_cents` and `n_claims` as of the calendar's last December; `group_cols` may include `accident_year`."""
    year = calendar.last_closed_year
    return (
        ledger.filter(F.year("month") <= year)
        .withColumn("accident_year", F.year("accident_month"))
        .groupBy(*group_cols)
        .agg(
            F.sum(incurred_at_year_end(year)).alias("incurred_cents"),
            *sum_columns("n_claims"),
        )
    )
