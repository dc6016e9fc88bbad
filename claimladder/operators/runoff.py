"""Claim valuations and benchmark reserves at each monthly anniversary of the accident date."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero
from claimladder.functions.dates import date_literal, month_index
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents, round_to_cent, to_cents
from claimladder.operators.joins import union_by_name
from claimladder.operators.macro import with_macro_factors
from claimladder.operators.series import running_totals

MAX_MONTHS = 120

# Log-normal claim severity parameters (mu, sigma) by loss type.
SEVERITY = {
    "collision": (9.2, 0.7),
    "bodily": (10.2, 0.8),
    "glass": (7.5, 0.4),
    "theft": (9.0, 0.6),
}


def _months_until(date_col: Column) -> Column:
    return month_index(date_col) - month_index("accident_date")


def _last_anniversary(cutoff: date, max_months: int) -> Column:
    """Return the index of the last monthly anniversary on or before the cutoff, capped at `max_months - 1`."""
    months = _months_until(date_literal(cutoff))
    is_after_cutoff = F.add_months("accident_date", months) > date_literal(cutoff)
    return F.least(months - is_after_cutoff.cast("int"), F.lit(max_months - 1))


def _next_anniversary(date_col: Column) -> Column:
    """Return the index of the first monthly anniversary on or after `date_col`."""
    months = _months_until(date_col)
    return F.greatest(
        months + (F.add_months("accident_date", months) < date_col).cast("int"),
        F.lit(0),
    )


def _valuation_date() -> Column:
    return F.add_months("accident_date", F.col("dev_month")).alias("valuation_date")


def valuation_schedule(
    claims: DataFrame, cutoff: date, max_months: int = MAX_MONTHS
) -> DataFrame:
    """Generate one row per claim and monthly accident anniversary up to the cutoff.

    Dates are clamped to month end, so 31 January is followed by the last day of February.
    """
    return (
        claims.filter(F.col("accident_date") <= date_literal(cutoff))
        .withColumn(
            "dev_month",
            F.explode(F.sequence(F.lit(0), _last_anniversary(cutoff, max_months))),
        )
        .select("claim_id", "dev_month", _valuation_date())
    )


def paid_as_of(
    claims: DataFrame,
    payments: DataFrame,
    cutoff: date,
    max_months: int = MAX_MONTHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the valuation schedule with cumulative payments on or before each date, not adjusted for inflation.

    Daily payments are assigned to the first anniversary on or after the payment date to avoid a range join.
    The join, the aggregation by anniversary and the running total then share a single shuffle by claim.
    """
    eligible_claims = claims.filter(F.col("accident_date") <= date_literal(cutoff))
    initial_rows = eligible_claims.selectExpr(
        "claim_id", "accident_date AS payment_date"
    )
    eligible_payments = payments.filter(
        all_not_null("claim_id") & (F.col("payment_date") <= date_literal(cutoff))
    )
    changes = (
        union_by_name([initial_rows, eligible_payments])
        .groupBy("claim_id", "payment_date")
        .agg(F.sum(to_cents("payment_amount")).alias("cents"))
        .repartition("claim_id")
        .join(eligible_claims, "claim_id")
        .groupBy(
            "claim_id",
            "accident_date",
            *keep,
            _next_anniversary(F.col("payment_date")).alias("dev_month")
        )
        .agg(coalesce_zero(F.sum("cents")).alias("cents"))
    )
    last_dev_month = _last_anniversary(cutoff, max_months)
    dense = running_totals(
        changes, ["claim_id"], "dev_month", last_dev_month, {"cents": "total"}
    )
    return dense.select(
        "claim_id",
        "dev_month",
        _valuation_date(),
        from_cents("total").alias("paid_amount"),
        *keep
    )


def with_expected_loss(
    claims: DataFrame,
    periods: DataFrame,
    severity: Mapping[str, tuple[float, float]] = SEVERITY,
) -> DataFrame:
    """Add `expected_loss`: the loss type's mean severity multiplied by the accident month's weather factor.

    Claims whose loss type is not in `severity` are dropped.
    """
    means = {
        loss_type: math.exp(mu + sigma**2 / 2)
        for loss_type, (mu, sigma) in severity.items()
    }
    mean_severity = F.create_map(
        *(F.lit(part) for item in means.items() for part in item)
    )[F.col("loss_type")]
    eligible_claims = claims.filter(F.col("loss_type").isin(*means))
    enriched_claims = with_macro_factors(
        eligible_claims, "accident_date", periods, ["weather_severity"]
    )
    return enriched_claims.withColumn(
        "expected_loss", mean_severity * F.col("weather_severity")
    )


def formula_reserves(
    paid: DataFrame,
    initial_share: float = 0.6,
    tau: float = 18,
    expense_share: float = 0.1,
) -> DataFrame:
    """Add benchmark reserves to `paid_as_of` output that includes an `expected_loss` column.

    The loss estimate starts at `initial_share` of the expected loss and converges exponentially to the full amount
    with a time constant of `tau` months. The case reserve is the estimate minus payments, floored at zero, and the
    expense reserve is `expense_share` of the case reserve.
    """
    progress = 1 - F.exp(-F.col("dev_month") / tau)
    estimate = F.col("expected_loss") * (initial_share + (1 - initial_share) * progress)
    unpaid = F.greatest(estimate - F.col("paid_amount"), F.lit(0.0))
    return paid.withColumns(
        {
            "case_reserve_amount": round_to_cent(unpaid),
            "expense_reserve_amount": round_to_cent(unpaid * expense_share),
        }
    )
