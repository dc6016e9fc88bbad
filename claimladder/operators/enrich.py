"""Enrich claims, payments and reserve snapshots with accident period and calendar attributes.

All input rows are preserved. Rows without a matching parent or calendar month get nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions.dates import month_start
from claimladder.functions.money import from_cents, scale_cents, to_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import lookup_join


def with_region(claims: DataFrame, policies: DataFrame) -> DataFrame:
    return lookup_join(
        claims,
        policies.select("policy_number", "region"),
        ["policy_number"],
        spread_by=["claim_id"],
    )


def claim_base(claims: DataFrame, policies: DataFrame, calendar: Calendar) -> DataFrame:
    """Enrich each claim with its accident period, policy region and the macro flags for its accident month."""
    flag_columns = {
        "covid_wave_flag": "is_covid_wave",
        "covid_lockdown_flag": "is_covid_lockdown",
        "weather_event_flag": "is_weather_event",
        "travel_boom_flag": "travel_boom",
    }
    return (
        with_region(claims, policies)
        .withColumn("accident_month", month_start("accident_date"))
        .join(
            calendar.lookup(accident_month="date_month", **flag_columns),
            "accident_month",
            "left",
        )
        .select(
            "claim_id",
            "claim_key",
            "policy_number",
            "accident_date",
            "reported_date",
            F.year("accident_date").alias("accident_year"),
            "accident_month",
            "loss_type",
            "claimant_age",
            "region",
            *flag_columns,
        )
    )


def index_payments(payments: DataFrame, calendar: Calendar) -> DataFrame:
    """Add `payment_month`, its `inflation_factor` and the inflation-adjusted amount as `inflated_cents`."""
    inflation_lookup = calendar.lookup(
        payment_month="date_month", inflation_factor="macro_inflation_factor"
    )
    return (
        payments.withColumn("payment_month", month_start("payment_date"))
        .join(inflation_lookup, "payment_month", "left")
        .withColumn(
            "inflated_cents",
            scale_cents(to_cents("payment_amount"), "inflation_factor"),
        )
    )


def enrich_payments(
    payments: DataFrame, claims: DataFrame, calendar: Calendar
) -> DataFrame:
    """Enrich each payment with its inflation-adjusted amount, rounded to the cent, and its claim's accident year."""
    accident_years = claims.select(
        "claim_id", F.year("accident_date").alias("accident_year")
    )
    joined_df = lookup_join(
        payments, accident_years, ["claim_id"], spread_by=["payment_id"]
    )
    return index_payments(joined_df, calendar).select(
        "payment_id",
        "claim_id",
        "payment_date",
        "payment_month",
        F.year("payment_date").alias("payment_year"),
        "payment_amount",
        "inflation_factor",
        from_cents("inflated_cents").alias("payment_amount_inflated"),
        "accident_year",
    )


def enrich_reserves(reserves: DataFrame, claims: DataFrame) -> DataFrame:
    """Enrich each snapshot with its valuation month and accident period. Reserves are not adjusted for inflation."""
    accident_dates = claims.select("claim_id", "accident_date")
    joined_df = lookup_join(
        reserves,
        accident_dates,
        ["claim_id"],
        spread_by=["valuation_date", "case_reserve_amount"],
    )
    return joined_df.select(
        "claim_id",
        F.year("accident_date").alias("accident_year"),
        month_start("accident_date").alias("accident_month"),
        "valuation_date",
        month_start("valuation_date").alias("valuation_month"),
        "case_reserve_amount",
        "expense_reserve_amount",
    )
