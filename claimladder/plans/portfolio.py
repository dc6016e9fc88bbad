"""Portfolio reports on premium, macro shocks and loss distribution across claims and policyholders."""

from pyspark.sql import DataFrame, SparkSession

from claimladder.book import Book
from claimladder.functions.dates import month_start
from claimladder.operators import (
    exposure,
    ledger,
    macro,
    portfolio,
    renewals,
    snapshots,
)
from claimladder.sources.scratch import materialized


def earn_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Expand each policy into monthly rows of earned exposure and premium."""
    book = Book.at(spark, source)
    return exposure.earn_exposure(book.policies, book.calendar)


def premium_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Sum premium by the year in which it was earned."""
    return exposure.premium_by_year(Book.at(spark, source).exposure)


def macro_factors(spark: SparkSession, source: str) -> DataFrame:
    """Return the pandemic, weather and travel multipliers for each claim's accident month."""
    book = Book.at(spark, source)
    accidents = book.claims.select(
        "claim_id", month_start("accident_date").alias("accident_month")
    )
    return macro.with_macro_factors(accidents, "accident_month", book.periods)


def expected_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Compute the expected claim count for each booked policy-month."""
    book = Book.at(spark, source)
    return macro.expected_frequency(book.exposure, book.periods)


def severity_loading(spark: SparkSession, source: str) -> DataFrame:
    """Scale each payment by the weather multiplier for its payment month."""
    book = Book.at(spark, source)
    return macro.severity_loading(
        book.payments, "payment_amount", "payment_date", book.periods
    )


def actual_vs_expected_claims(spark: SparkSession, source: str) -> DataFrame:
    """Compare actual and expected claim counts by month and region."""
    book = Book.at(spark, source)
    return macro.actual_vs_expected_claims(
        book.exposure, book.claims, book.policies, book.periods
    )


def macro_flag_effects(spark: SparkSession, source: str) -> DataFrame:
    """Compare claim frequency and severity in months with and without each macro shock."""
    book = Book.at(spark, source)
    entries = ledger.entries(
        book.claims,
        ledger.closing_movements(book.payments, book.reserves, book.calendar),
    )
    return macro.flag_effects(entries, book.exposure, book.calendar)


def large_losses(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident year's top ten claims by incurred amount, with their share of its losses."""
    book = Book.at(spark, source)
    extra_cols = ["policy_number", "loss_type"]
    claims = portfolio.positive_incurred_claims(
        book.claims, book.payments, book.reserves, book.calendar, extra_cols
    )
    return portfolio.large_losses(materialized(claims))


def severity_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median and upper quantiles of claim severity by accident year and loss type."""
    book = Book.at(spark, source)
    claims = portfolio.positive_incurred_claims(
        book.claims, book.payments, book.reserves, book.calendar, ["loss_type"]
    )
    return portfolio.severity_quantiles(claims, ["accident_year", "loss_type"])


def holder_loss_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compute earned premium, projected losses and loss ratio per policyholder."""
    book = Book.at(spark, source)
    return portfolio.holder_loss_ratio(
        book.policies,
        book.exposure,
        book.claims,
        book.payments,
        book.reserves,
        book.calendar,
    )


def distinct_reserved_claims(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate distinct count of claims with a reserve, per month, per year and overall."""
    return snapshots.distinct_reserved_claims(Book.at(spark, source).reserves)


def renewal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Return each policy's renewal chain and the chain's prior claims, for experience rating."""
    book = Book.at(spark, source)
    return renewals.renewal_chains(book.policies, book.claims)
