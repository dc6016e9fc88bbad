"""Reserve runoff analysis: compare past reserves with subsequent claim development."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.money import from_cents, to_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.chain_ladder import materialise_triangle
from claimladder.operators.ledger import MEASURES
from claimladder.operators.triangles import incurred_triangle


def _totals_by_reserve_year(ledger: DataFrame) -> DataFrame:
    """Return yearly claim totals, once with a null `reserve_year` and once per prior year end with a nonzero reserve."""
    grouped_by_year = ledger.groupBy(
        "claim_id", "accident_month", F.expr("make_date(year(month), 12, 1) AS month")
    )
    claim_window = Window.partitionBy("claim_id", "accident_month").orderBy("month")
    prior_years_window = claim_window.rowsBetween(Window.unboundedPreceding, -1)
    reserve_years = F.collect_list(
        F.when(F.col("reserve_cents") != 0, F.year("month"))
    ).over(prior_years_window)
    return (
        grouped_by_year.agg(*sum_columns(*MEASURES))
        .withColumn("reserved_in", reserve_years)
        .withColumn(
            "reserve_year", F.expr("explode(array_append(reserved_in, int(NULL)))")
        )
    )


def reserve_runoff(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare each accident year's year-end reserve with subsequent payments and the reserve at each later year end.

    The ledger contains payments and December reserves. A negative `runoff_result` indicates a reserve deficiency.
    `unreserved_cost` is the subsequent cost of claims whose total reserve was 0 at `reserve_year`: those not yet
    reported, closed prematurely or missing a snapshot. It is computed as total cost minus the cost of reserved claims,
    so the ledger is read once and each claim is replicated only for the few year ends at which it was open.
    """
    cells = materialise_triangle(
        incurred_triangle(_totals_by_reserve_year(ledger), calendar, ["reserve_year"])
    ).select(
        *("accident_year", "reserve_year", "valuation_year"),
        to_cents("paid_to_date").alias("paid"),
        to_cents("reserve_amount").alias("reserve"),
    )
    valuation_totals = cells.filter("reserve_year IS NULL").drop("reserve_year")
    held_reserves = valuation_totals.selectExpr(
        "accident_year",
        "valuation_year AS reserve_year",
        "paid AS paid_then",
        "reserve AS held",
    )
    join_keys = ["accident_year", "reserve_year", "valuation_year"]
    subsequent_cost = F.expr("paid - paid_then + reserve")
    return (
        held_reserves.join(valuation_totals, "accident_year")
        .filter("valuation_year > reserve_year")
        .join(
            cells.selectExpr(*join_keys, "paid + reserve AS reserved_cost"),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            from_cents("held").alias("held_reserve"),
            from_cents(F.expr("paid - paid_then")).alias("paid_since"),
            from_cents("reserve").alias("remaining_reserve"),
            from_cents(F.col("held") - subsequent_cost).alias("runoff_result"),
            F.try_divide(F.col("held") - subsequent_cost, "held").alias("runoff_ratio"),
            from_cents(subsequent_cost - coalesce_zero("reserved_cost")).alias(
                "unreserved_cost"
            ),
        )
    )
