"""Development triangles in long format: one row per origin period and development age.

The loss ledger is aggregated to triangle cells before running totals are computed, so window sizes depend
on the time span and not on the number of claims.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns, integer_divide
from claimladder.functions.dates import (
    date_literal,
    development_month,
    development_year,
    month_index,
)
from claimladder.functions.money import from_cents, to_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.ledger import MEASURES
from claimladder.operators.series import running_totals

_TOTALS = {"paid_cents": "paid_to_date_cents", "n_claims": "claims_to_date"}
_BALANCES = ("reserve_cents",)


def _monthly_running_totals(
    ledger: DataFrame, calendar: Calendar, origin: Column, cutoff: date = date.max
) -> DataFrame:
    """Compute running totals per `origin` for every calendar month from its first ledger entry onwards."""
    changes = ledger.groupBy(
        origin.alias("origin"), month_index("month").alias("month_index")
    ).agg(*sum_columns(*MEASURES))
    dense = running_totals(
        changes,
        ["origin"],
        "month_index",
        calendar.last_index(cutoff),
        _TOTALS,
        _BALANCES,
    )
    return dense.join(calendar.by_index("valuation_month"), "month_index")


def paid_triangle(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute cumulative paid losses and observable claim counts by accident year and development month.

    Totals can decrease at a year's highest development ages, because its later accident months would only reach
    those ages after the calendar ends.
    """
    return (
        _monthly_running_totals(ledger, calendar, F.col("accident_month"))
        .groupBy(
            F.year("origin").alias("accident_year"),
            development_month("origin", "valuation_month").alias("dev_month"),
        )
        .agg(
            from_cents(F.sum("paid_to_date_cents")).alias("paid_to_date"),
            F.sum("claims_to_date").alias("n_claims"),
        )
    )


def quarterly_paid_triangle(
    ledger: DataFrame, calendar: Calendar, cutoff: date
) -> DataFrame:
    """Compute cumulative paid losses by accident quarter at every quarter end up to the cutoff."""
    return (
        _monthly_running_totals(
            ledger, calendar, F.trunc("accident_month", "quarter"), cutoff
        )
        .filter(F.month("valuation_month").isin(3, 6, 9, 12))
        .select(
            F.col("origin").alias("accident_quarter"),
            integer_divide(development_month("origin", "valuation_month"), 3)
            .cast("int")
            .alias("dev_quarter"),
            from_cents("paid_to_date_cents").alias("paid_to_date"),
        )
    )


def reserve_rollforward(
    ledger: DataFrame, calendar: Calendar, cutoff: date
) -> DataFrame:
    """Compute the opening reserve, payments, closing reserve and change in incurred by accident year and month."""
    previous_month_window = (
        Window.partitionBy("origin").orderBy("month_index").rangeBetween(-1, -1)
    )
    return (
        _monthly_running_totals(ledger, calendar, F.year("accident_month"), cutoff)
        .withColumn(
            "opening_cents",
            coalesce_zero(F.sum("reserve_cents").over(previous_month_window)),
        )
        .select(
            F.col("origin").alias("accident_year"),
            "valuation_month",
            from_cents("opening_cents").alias("opening_reserve"),
            from_cents("paid_cents").alias("paid_in_month"),
            from_cents("reserve_cents").alias("closing_reserve"),
            from_cents(F.expr("paid_cents + reserve_cents - opening_cents")).alias(
                "incurred_change"
            ),
        )
    )


def _yearly_changes(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    return ledger.groupBy(
        *by,
        F.year("accident_month").alias("accident_year"),
        F.year("month").alias("valuation_year"),
    ).agg(
        *sum_columns("paid_cents", "n_claims"),
        F.expr("sum(IF(month(month) = 12, reserve_cents, 0)) AS reserve_cents"),
    )


def _year_end_cells(
    changes: DataFrame, calendar: Calendar, by: Sequence[str]
) -> DataFrame:
    origin_keys = [*by, "accident_year"]
    dense = running_totals(
        changes,
        origin_keys,
        "valuation_year",
        calendar.last_closed_year,
        _TOTALS,
        _BALANCES,
    )
    return dense.filter(F.col("valuation_year").isin(calendar.closed_years)).select(
        *by,
        "accident_year",
        "valuation_year",
        development_year("accident_year", "valuation_year").alias("dev_year"),
        F.col("claims_to_date").alias("n_claims"),
        from_cents("paid_to_date_cents").alias("paid_to_date"),
        from_cents("reserve_cents").alias("reserve_amount"),
        from_cents(F.expr("paid_to_date_cents + reserve_cents")).alias(
            "incurred_amount"
        ),
    )


def incurred_triangle(
    ledger: DataFrame, calendar: Calendar, by: Sequence[str] = ()
) -> DataFrame:
    """Compute paid, reserved and incurred losses at each year end, grouped by accident year and the `by` columns.

    Reserves come only from that year's December snapshots and are not forward-filled.
    """
    return _year_end_cells(_yearly_changes(ledger, by), calendar, by).drop("n_claims")


def segment_triangles(
    ledger: DataFrame, calendar: Calendar, by: Sequence[str]
) -> DataFrame:
    """Build incurred triangles for every combination of the segment columns, including the grand total.

    `segment_level` concatenates the names of a row's grouping columns, which distinguishes a null segment value
    from a subtotal.
    """
    cell_keys = ("accident_year", "valuation_year")
    grouping_sets = [
        [*subset, *cell_keys]
        for size in range(len(by) + 1)
        for subset in combinations(by, size)
    ]
    segment_level = F.concat_ws(
        "_", *(F.when(F.grouping(name) == 0, name) for name in by)
    )
    changes = (
        _yearly_changes(ledger, by)
        .groupingSets(grouping_sets, *by, *cell_keys)
        .agg(segment_level.alias("segment_level"), *sum_columns(*MEASURES))
        .replace("", "total", "segment_level")
    )
    return _year_end_cells(changes, calendar, ["segment_level", *by])


def combine_segments(triangles: DataFrame) -> DataFrame:
    """Sum incurred amounts across segment triangles into portfolio totals. Segments must not overlap."""
    return triangles.groupBy("accident_year", "valuation_year", "dev_year").agg(
        from_cents(F.sum(to_cents("incurred_amount"))).alias("incurred_amount")
    )


def position_at(ledger: DataFrame, month: date) -> DataFrame:
    """Return cumulative paid losses and reserves by accident year as of the end of `month`."""
    month = date_literal(month)
    reserve = F.when(F.col("month") == month, F.col("reserve_cents")).otherwise(0)
    return (
        ledger.filter(F.col("month") <= month)
        .groupBy(F.year("accident_month").alias("accident_year"))
        .agg(
            from_cents(F.sum("paid_cents")).alias("paid_to_date"),
            from_cents(F.sum(reserve)).alias("reserve_amount"),
        )
    )


def reported_count_triangle(claims: DataFrame, cutoff: date) -> DataFrame:
    """Compute cumulative reported claim counts by accident year and valuation year, up to the cutoff."""
    changes = (
        claims.filter(
            F.col("reported_date").between(F.col("accident_date"), date_literal(cutoff))
        )
        .groupBy(
            F.year("accident_date").alias("accident_year"),
            F.year("reported_date").alias("report_year"),
        )
        .agg(F.count("*").alias("n_claims"))
    )
    return (
        changes.withColumn(
            "valuation_year", F.explode(F.sequence("accident_year", F.lit(cutoff.year)))
        )
        .withColumn("dev_year", development_year("accident_year", "valuation_year"))
        .groupBy("accident_year", "valuation_year", "dev_year")
        .agg(
            F.expr("sum(IF(report_year <= valuation_year, n_claims, 0)) AS n_reported")
        )
    )
