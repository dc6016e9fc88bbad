"""Staging and intermediate relations, each published as a view named after its function."""

from pyspark.sql import DataFrame, SparkSession

from claimladder.book import Book
from claimladder.operators import checks, development, enrich, exposure, staging
from claimladder.sources.csv_extracts import parse_lines
from claimladder.sources.readers import publish_view
from claimladder.sources.schemas import RAW_SCHEMAS


def staging_relations(book: Book) -> dict[str, DataFrame]:
    return {
        "stage_policies": book.policies,
        "stage_exposure": book.exposure,
        "stage_claims": book.claims,
        "stage_payments": book.payments,
        "stage_reserves": book.reserves,
        "stage_transactions": book.transactions,
        "stage_calendar": book.calendar.staged,
    }


def build_intermediate_relations(book: Book) -> dict[str, DataFrame]:
    paid = development.cumulative_paid(book.claims, book.payments, book.calendar)
    return {
        "claim_base": enrich.claim_base(book.claims, book.policies, book.calendar),
        "enrich_payments": enrich.enrich_payments(
            book.payments, book.claims, book.calendar
        ),
        "enrich_reserves": enrich.enrich_reserves(book.reserves, book.claims),
        "exposure_summary": exposure.exposure_summary(book.exposure, book.policies),
        "cumulative_paid": paid,
        "development_axes": development.development_axes(paid),
    }


def countable_relations(book: Book) -> dict[str, DataFrame]:
    """Return cheaper versions of the intermediate relations with the same rows, for row counts and quality checks.

    When claim ids are unique, the claims join cannot fan out, so payments and snapshots skip that join and its
    columns. Both claim-month views share one DataFrame because `development_axes` only adds columns.
    """
    relations = build_intermediate_relations(book)
    relations["cumulative_paid"] = relations["development_axes"]
    if not checks.check_unique(book.claims, "claim_id").count():
        empty_df = book.claims.filter("false")
        claim_cols = ("accident_year", "accident_month")
        relations["enrich_payments"] = enrich.enrich_payments(
            book.payments, empty_df, book.calendar
        ).drop(*claim_cols)
        relations["enrich_reserves"] = enrich.enrich_reserves(
            book.reserves, empty_df
        ).drop(*claim_cols)
    return relations


def stage_policies(spark: SparkSession, source: str) -> DataFrame:
    """Publish typed policies with a surrogate key."""
    return publish_view(Book.at(spark, source).policies, "stage_policies")


def stage_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Publish typed exposure records for booked policy-months."""
    return publish_view(Book.at(spark, source).exposure, "stage_exposure")


def stage_claims(spark: SparkSession, source: str) -> DataFrame:
    """Publish typed claims with a surrogate key."""
    return publish_view(Book.at(spark, source).claims, "stage_claims")


def stage_payments(spark: SparkSession, source: str) -> DataFrame:
    """Publish typed payments, including reversals."""
    return publish_view(Book.at(spark, source).payments, "stage_payments")


def stage_reserves(spark: SparkSession, source: str) -> DataFrame:
    """Publish typed reserve snapshots."""
    return publish_view(Book.at(spark, source).reserves, "stage_reserves")


def stage_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Publish typed claim lifecycle events."""
    return publish_view(Book.at(spark, source).transactions, "stage_transactions")


def stage_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Publish the monthly calendar with boolean flags and the inflation index."""
    return publish_view(Book.at(spark, source).calendar.staged, "stage_calendar")


def stage_transactions_csv(spark: SparkSession, source: str) -> DataFrame:
    """Publish lifecycle events parsed directly from archived CSV lines, skipping only the malformed lines."""
    lines = (
        Book.at(spark, source)
        .source("csv_lines")
        .filter("source_name = 'raw_transactions' AND line_no != 1")
    )
    events = parse_lines(
        lines.select("line_text"), RAW_SCHEMAS["raw_transactions"]
    ).filter("reason IS NULL")
    return publish_view(staging.stage_transactions(events), "stage_transactions_csv")


def claim_base(spark: SparkSession, source: str) -> DataFrame:
    """Publish claims enriched with accident period, region and macro flags."""
    book = Book.at(spark, source)
    return publish_view(
        enrich.claim_base(book.claims, book.policies, book.calendar), "claim_base"
    )


def enrich_payments(spark: SparkSession, source: str) -> DataFrame:
    """Publish inflation-adjusted payments with the claim's accident year."""
    book = Book.at(spark, source)
    return publish_view(
        enrich.enrich_payments(book.payments, book.claims, book.calendar),
        "enrich_payments",
    )


def enrich_reserves(spark: SparkSession, source: str) -> DataFrame:
    """Publish reserve snapshots with the valuation month and the claim's accident period."""
    book = Book.at(spark, source)
    return publish_view(
        enrich.enrich_reserves(book.reserves, book.claims), "enrich_reserves"
    )


def exposure_summary(spark: SparkSession, source: str) -> DataFrame:
    """Publish earned exposure and premium aggregated by year and region."""
    book = Book.at(spark, source)
    return publish_view(
        exposure.exposure_summary(book.exposure, book.policies), "exposure_summary"
    )


def claim_month_spine(spark: SparkSession, source: str) -> DataFrame:
    """Publish a date spine with one row per claim and calendar month, starting at the accident month."""
    book = Book.at(spark, source)
    return publish_view(
        development.claim_month_spine(book.claims, book.calendar), "claim_month_spine"
    )


def monthly_paid(spark: SparkSession, source: str) -> DataFrame:
    """Publish inflation-adjusted payments for every claim-month."""
    book = Book.at(spark, source)
    return publish_view(
        development.monthly_paid(book.claims, book.payments, book.calendar),
        "monthly_paid",
    )


def cumulative_paid(spark: SparkSession, source: str) -> DataFrame:
    """Publish inflation-adjusted payments and their running total for every claim-month."""
    book = Book.at(spark, source)
    return publish_view(
        development.cumulative_paid(book.claims, book.payments, book.calendar),
        "cumulative_paid",
    )


def development_axes(spark: SparkSession, source: str) -> DataFrame:
    """Publish every claim-month with its development age in months, quarters and years."""
    return publish_view(
        development.development_axes(cumulative_paid(spark, source)), "development_axes"
    )
