"""Analyses of the full reserve snapshot history, the largest table in a book of business."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.dates import month_from_index, month_index, month_start
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents, reserve_cents, to_cents
from claimladder.operators import ledger
from claimladder.operators.calendar import Calendar
from claimladder.operators.triangles import incurred_triangle

# HyperLogLog sketches with 2^14 registers estimate a distinct count with a standard error of about 0.8%.
SKETCH_BITS = 14


def _yearly_balances(snapshots: DataFrame) -> DataFrame:
    """Sum `cents` into one row per claim and year, with twelve `balances` that are null for missing months.

    Pivoting the months into an array makes the downstream shuffle by claim up to twelve times smaller.
    """
    monthly_sums_sql = ", ".join(
        f"sum(IF(month = {month}, cents, NULL))" for month in range(1, 13)
    )
    return (
        snapshots.filter(all_not_null("claim_id", "valuation_date"))
        .selectExpr(
            "claim_id",
            "year(valuation_date) AS year",
            "month(valuation_date) AS month",
            "cents",
        )
        .groupBy("claim_id", "year")
        .agg(F.expr(f"array({monthly_sums_sql}) AS balances"))
    )


def find_snapshot_gaps(reserves: DataFrame) -> DataFrame:
    """Find gaps in each claim's monthly snapshots, with the number of missing year ends and the preceding reserve."""
    claim_window = Window.partitionBy("claim_id").orderBy("present")
    gap_start = F.col("present") + 1
    next_snapshot = F.col("resumed")
    return (
        _yearly_balances(reserves.withColumn("cents", coalesce_zero(reserve_cents())))
        .repartition("claim_id")
        .select("claim_id", "year", F.posexplode("balances").alias("month", "cents"))
        .filter(all_not_null("cents"))
        .withColumn("present", F.col("year") * 12 + F.col("month"))
        .withColumn("resumed", F.lead("present").over(claim_window))
        .filter(next_snapshot > gap_start)
        .select(
            "claim_id",
            month_from_index(gap_start).alias("gap_start"),
            month_from_index(next_snapshot - 1).alias("gap_end"),
            (next_snapshot - gap_start).alias("n_months"),
            (F.floor(next_snapshot / 12) - F.floor(gap_start / 12))
            .cast("int")
            .alias("n_decembers"),
            from_cents("cents").alias("reserve_before"),
        )
    )


def _forward_fill_reserves(
    claims: DataFrame, reserves: DataFrame, last_year: int
) -> DataFrame:
    """Forward-fill each claim's balance to every year end and sum by accident year and valuation year."""
    last_month = F.expr(
        "array_max(transform(balances, (cents, month) -> IF(cents IS NULL, NULL, month)))"
    )
    next_year = F.lead("year").over(Window.partitionBy("claim_id").orderBy("year"))
    return (
        _yearly_balances(
            reserves.withColumn("cents", reserve_cents()).filter(all_not_null("cents"))
        )
        .filter(F.col("year") <= last_year)
        .withColumn("month", last_month)
        .selectExpr("claim_id", "year", "month", "balances[month] AS cents")
        .join(ledger.claims_with_accident_month(claims), "claim_id")
        .filter(F.col("year") * 12 + F.col("month") >= month_index("accident_month"))
        .withColumn("until", F.coalesce(next_year - 1, F.lit(last_year)))
        .filter("cents != 0")
        .withColumn("valuation_year", F.explode(F.sequence("year", "until")))
        .groupBy(F.year("accident_month").alias("accident_year"), "valuation_year")
        .agg(
            *sum_columns("cents"),
            F.expr("count_if(valuation_year > year OR month < 11) AS n_carried"),
        )
    )


def carried_reserve_triangle(
    claims: DataFrame, payments: DataFrame, reserves: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the incurred triangle, forward-filling a claim's reserve when its December snapshot is missing."""
    paid = incurred_triangle(
        ledger.entries(claims, ledger.paid_movements(payments, calendar)), calendar
    )
    filled_reserves = _forward_fill_reserves(
        claims, reserves, calendar.last_closed_year
    )
    return paid.join(
        filled_reserves, ["accident_year", "valuation_year"], "left"
    ).select(
        "accident_year",
        "valuation_year",
        "paid_to_date",
        from_cents(coalesce_zero("cents")).alias("reserve_amount"),
        from_cents(to_cents("paid_to_date") + coalesce_zero("cents")).alias(
            "incurred_amount"
        ),
        coalesce_zero("n_carried").alias("n_carried"),
    )


def distinct_reserved_claims(reserves: DataFrame) -> DataFrame:
    """Estimate the distinct count of claims with a positive case reserve per month, per year and overall.

    Claim ids are not shuffled: each task builds monthly HyperLogLog sketches, which are merged for longer periods.
    """
    periods = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (period_type, period_start)"
    return (
        reserves.filter(
            all_not_null("claim_id", "valuation_date")
            & (F.col("case_reserve_amount") > 0)
        )
        .groupBy(month_start("valuation_date").alias("month"))
        .agg(
            F.count("*").alias("n_snapshots"),
            F.hll_sketch_agg(F.xxhash64("claim_id"), SKETCH_BITS).alias("sketch"),
        )
        .selectExpr(periods, "n_snapshots", "sketch")
        .groupBy("period_type", "period_start")
        .agg(
            *sum_columns("n_snapshots"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_claims"),
        )
    )
