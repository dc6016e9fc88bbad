"""Apply macro shocks (multipliers effective over a range of months) to claim frequency and severity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.dates import month_index, month_start
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents, scale_cents, to_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import preaggregated_join, union_by_name
from claimladder.operators.ledger import closing_values
from claimladder.sources.schemas import CALENDAR_FLAGS

FACTORS = ("covid_frequency", "weather_severity", "travel")

# Expected claims per policy-month before macro factors are applied.
BASE_CLAIM_RATE = 0.05


def with_macro_factors(
    df: DataFrame,
    date_column: str,
    periods: DataFrame,
    factors: Sequence[str] = FACTORS,
) -> DataFrame:
    """Add one column per factor with the multiplier for each row's month, or 1 if the date is null or no period matches.

    Overlapping periods are resolved by earliest start, then smallest multiplier. Periods are reduced to one
    row per month, so the broadcast size is bounded by the date range regardless of the number of periods. Later
    dates are clamped to the month after the latest period boundary.
    """
    periods = periods.filter(F.col("factor").isin(*factors))
    horizon = periods.agg(
        month_index(F.max(F.greatest("from_month", "to_month"))) + 1
    ).scalar()
    first_periods = [
        F.min(F.when(F.col("factor") == name, F.struct("from_month", "multiplier")))
        for name in factors
    ]
    monthly_factors = (
        periods.filter("to_month IS NULL OR to_month >= from_month")
        .withColumn("_last", F.coalesce(month_index("to_month"), horizon))
        .withColumn("_month", F.explode(F.sequence(month_index("from_month"), "_last")))
        .groupBy("_month")
        .agg(
            *(
                period.multiplier.alias(name)
                for period, name in zip(first_periods, factors)
            )
        )
    )
    month_key = F.when(
        all_not_null(date_column), F.least(month_index(date_column), horizon)
    )
    enriched = df.withColumn("_month", month_key).join(
        F.broadcast(monthly_factors), "_month", "left"
    )
    return enriched.drop("_month").fillna(1.0, list(factors))


def expected_frequency(
    exposure: DataFrame, periods: DataFrame, base_rate: float = BASE_CLAIM_RATE
) -> DataFrame:
    """Compute expected claims per booked policy-month. The rate applies per row, regardless of earned exposure."""
    policy_months = exposure.select("policy_number", "date_month")
    enriched = with_macro_factors(
        policy_months, "date_month", periods, ["covid_frequency", "travel"]
    )
    return enriched.withColumn(
        "expected_claims", base_rate * F.col("covid_frequency") * F.col("travel")
    )


def severity_loading(
    df: DataFrame, amount_column: str, date_column: str, periods: DataFrame
) -> DataFrame:
    """Add the weather multiplier for each row's month and the loaded amount, rounded to the cent."""
    enriched = with_macro_factors(df, date_column, periods, ["weather_severity"])
    return enriched.withColumn(
        "loaded_amount",
        from_cents(scale_cents(to_cents(amount_column), "weather_severity")),
    )


def actual_vs_expected_claims(
    exposure: DataFrame,
    claims: DataFrame,
    policies: DataFrame,
    periods: DataFrame,
    base_rate: float = BASE_CLAIM_RATE,
) -> DataFrame:
    """Compare actual and expected claim counts by month and region."""
    count_cols = ("n_booked", "actual_claims")
    booked = exposure.select(
        "policy_number",
        month_start("date_month").alias("date_month"),
        F.lit(1).alias("n_booked"),
    )
    accidents = claims.select(
        "policy_number",
        month_start("accident_date").alias("date_month"),
        F.lit(1).alias("actual_claims"),
    )
    facts = union_by_name([booked, accidents]).filter(all_not_null("date_month"))
    monthly_counts = (
        preaggregated_join(
            facts,
            policies.select("policy_number", "region"),
            "policy_number",
            count_cols,
            "left",
        )
        .groupBy("date_month", "region")
        .agg(*sum_columns(*count_cols))
        .fillna(0, list(count_cols))
    )
    expected = (
        F.col("n_booked") * base_rate * F.col("covid_frequency") * F.col("travel")
    )
    return with_macro_factors(
        monthly_counts, "date_month", periods, ["covid_frequency", "travel"]
    ).select(
        "date_month",
        "region",
        expected.alias("expected_claims"),
        "actual_claims",
        F.try_divide("actual_claims", expected).alias("actual_to_expected"),
    )


def flag_effects(
    ledger: DataFrame, exposure: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute claim frequency and severity for months with and without each calendar flag, through the last December."""
    losses = closing_values(ledger, calendar, ["accident_month"]).withColumnRenamed(
        "accident_month", "date_month"
    )
    earned = exposure.groupBy(month_start("date_month").alias("date_month")).agg(
        *sum_columns("earned_exposure")
    )
    flags = calendar.staged.filter(
        F.year("date_month") <= calendar.last_closed_year
    ).unpivot("date_month", list(CALENDAR_FLAGS), "flag_name", "flag_value")
    # Both aggregates have one row per month, so they are small enough to broadcast.
    return (
        flags.join(F.broadcast(earned), "date_month", "left")
        .join(F.broadcast(losses), "date_month", "left")
        .groupBy("flag_name", "flag_value")
        .agg(
            F.count("*").alias("n_months"),
            coalesce_zero(F.sum("earned_exposure")).alias("earned_exposure"),
            coalesce_zero(F.sum("n_claims")).alias("n_claims"),
            from_cents(coalesce_zero(F.sum("incurred_cents"))).alias("incurred_amount"),
        )
        .withColumns(
            {
                "frequency": F.try_divide("n_claims", "earned_exposure"),
                "severity": F.try_divide("incurred_amount", "n_claims"),
            }
        )
    )
