"""Portfolio loss analysis: large losses, severity distributions and loss ratios per policyholder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import sum_columns
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents
from claimladder.operators import chain_ladder, ledger
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import union_by_name
from claimladder.operators.triangles import incurred_triangle
from claimladder.sources.scratch import materialized

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

# Premiums that net to zero can leave a floating-point residual, which must not be used as a divisor.
MIN_PREMIUM = 0.001


def positive_incurred_claims(
    claims: DataFrame,
    payments: DataFrame,
    reserves: DataFrame,
    calendar: Calendar,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return claims with positive `incurred_cents` as of the calendar's last December."""
    posted = ledger.posted_entries(
        claims, ledger.closing_movements(payments, reserves, calendar), keep
    )
    losses = ledger.closing_values(
        posted, calendar, ["claim_id", "accident_year", *keep]
    )
    return losses.filter("incurred_cents > 0").drop("n_claims")


def large_losses(losses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest claims per accident year, with their share of that year's losses.

    The rank filter directly follows the window, so each task shuffles only its local top N claims.
    """
    rank_window = Window.partitionBy("accident_year").orderBy(
        F.desc("incurred_cents"), "claim_id"
    )
    ranked = losses.withColumn("loss_rank", F.row_number().over(rank_window)).filter(
        F.col("loss_rank") <= top_n
    )
    yearly_totals = losses.groupBy("accident_year").agg(
        F.sum("incurred_cents").alias("year_cents")
    )
    return ranked.join(F.broadcast(yearly_totals), "accident_year").select(
        "accident_year",
        "loss_rank",
        *(
            name
            for name in losses.columns
            if name not in ("accident_year", "incurred_cents")
        ),
        from_cents("incurred_cents").alias("incurred_amount"),
        (F.col("incurred_cents") / F.col("year_cents")).alias("share_of_year"),
    )


def severity_quantiles(losses: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's exact claim count and maximum cost, and approximate quantiles from mergeable sketches."""
    quantiles = F.percentile_approx(
        "incurred_cents", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return losses.groupBy(*group_cols).agg(
        F.count("*").alias("n_claims"),
        from_cents(F.max("incurred_cents")).alias("max_incurred"),
        *(
            from_cents(quantiles[index]).alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def totals_by_holder(policies: DataFrame, *facts: DataFrame) -> DataFrame:
    """Roll up fact tables keyed by `policy_number` to policyholder totals, and count each holder's policies.

    Facts and policies are unioned and aggregated instead of joined. This avoids join fan-out, and skewed keys
    (fleet policies and large holders) are partially aggregated before each shuffle.
    """
    measures = [name for df in facts for name in df.columns if name != "policy_number"]
    return (
        union_by_name([policies.select("policy_number", "policy_holder_id"), *facts])
        .groupBy("policy_number")
        .agg(
            F.max("policy_holder_id").alias("policy_holder_id"), *sum_columns(*measures)
        )
        .filter(all_not_null("policy_holder_id"))
        .groupBy("policy_holder_id")
        .agg(F.count("*").alias("n_policies"), *sum_columns(*measures))
        .fillna(0, measures)
    )


def holder_loss_ratio(
    policies: DataFrame,
    exposure: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    reserves: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute each policyholder's loss ratio, projecting losses with the portfolio factor for each accident year."""
    keep = ["policy_number"]
    opening = ledger.opening_entries(claims, keep)
    posted = materialized(
        ledger.posted_entries(
            claims, ledger.build_movements(payments, reserves, calendar), keep
        )
    )
    triangle = chain_ladder.materialise_triangle(
        incurred_triangle(opening.unionByName(posted), calendar)
    )
    yearly_factors = chain_ladder.diagonal_with_factors(triangle).select(
        "accident_year", "cumulative_ldf"
    )
    ultimate_loss = from_cents("incurred_cents") * F.col("cumulative_ldf")
    losses = (
        ledger.closing_values(posted, calendar, ["claim_id", "accident_year", *keep])
        .join(F.broadcast(yearly_factors), "accident_year")
        .select(*keep, "incurred_cents", ultimate_loss.alias("ultimate_loss"))
    )
    claim_counts = opening.filter(
        F.year("accident_month") <= calendar.last_closed_year
    ).select(*keep, "n_claims")
    premium = F.col("earned_premium")
    return totals_by_holder(
        policies, exposure.select(*keep, "earned_premium"), claim_counts, losses
    ).select(
        "policy_holder_id",
        "n_policies",
        "earned_premium",
        "n_claims",
        from_cents("incurred_cents").alias("incurred_amount"),
        "ultimate_loss",
        F.when(premium > MIN_PREMIUM, F.col("ultimate_loss") / premium).alias(
            "loss_ratio"
        ),
    )
