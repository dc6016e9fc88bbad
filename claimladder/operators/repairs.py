"""Estimate the reserve impact of correcting mistyped claim IDs, without modifying any rows.

Payments and snapshots with an unknown claim ID are excluded from the triangles. Each mistyped ID is treated here as an
alias of the intended claim, so a single pass over the history values the portfolio both before and after the repairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions.money import from_cents, to_cents
from claimladder.operators import chain_ladder, ledger, triangles
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import prune_lookup
from claimladder.sources.scratch import materialized

# Sentinel distance for IDs that need no repair, and the maximum edit distance of a repair.
_AS_BOOKED, _ONE_EDIT = -1, 1
_CHANGE_COLUMNS = {
    "paid_to_date": "paid_change",
    "reserve_amount": "reserve_change",
    "ultimate_loss": "ultimate_change",
}


def entries_by_distance(
    claims: DataFrame, movements: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build the ledger with all unambiguous repairs applied, tagging each entry with its booked ID's edit `distance`.

    `candidates` is the `find_repair_candidates` output for claim IDs. A claim counts once, even with several aliases.
    """
    repairs = candidates.filter("is_sole_nearest").selectExpr(
        "missing_key", "parent_key AS claim_id", "distance"
    )
    repairs = materialized(repairs.distinct())
    claim_dates = claims.select("claim_id", "accident_date")
    matched = repairs.join(prune_lookup(claim_dates, repairs, "claim_id"), "claim_id")
    aliases = materialized(
        matched.selectExpr("missing_key AS claim_id", "accident_date", "distance")
    )
    known_claims = claim_dates.withColumn("distance", F.lit(_AS_BOOKED))
    keep = ["distance"]
    posted = ledger.posted_entries(known_claims.unionByName(aliases), movements, keep)
    return ledger.opening_entries(known_claims, keep).unionByName(posted)


def repair_effect(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Value each accident year at the last December with repairs up to `max_distance`, and report changes from baseline.

    Factors are refitted for each threshold, so a year's ultimate loss can change even if none of its rows do.
    """
    group_cols = ["max_distance"]
    thresholds = F.explode(F.sequence("distance", F.lit(_ONE_EDIT)))
    scenarios = ledger.cohort_totals(entries, ["distance"]).withColumn(
        "max_distance", thresholds
    )
    triangle = chain_ladder.materialise_triangle(
        triangles.incurred_triangle(scenarios, calendar, group_cols), group_cols
    )
    factors = chain_ladder.mean_factors(triangle, group_cols)
    diagonal = chain_ladder.with_factors(
        chain_ladder.latest_diagonal(triangle, group_cols), factors, group_cols
    )

    def compute_delta(column: str) -> Column:
        baseline = F.max(F.when(F.col("max_distance") == _AS_BOOKED, to_cents(column)))
        return from_cents(
            to_cents(column) - baseline.over(Window.partitionBy("accident_year"))
        ).alias(_CHANGE_COLUMNS[column])

    return (
        diagonal.withColumn("ultimate_loss", chain_ladder.projected_ultimate())
        .select(
            *group_cols,
            "accident_year",
            *_CHANGE_COLUMNS,
            *map(compute_delta, _CHANGE_COLUMNS)
        )
        .filter(F.col("max_distance") != _AS_BOOKED)
    )
