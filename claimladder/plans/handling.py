"""Claim handling reports derived from lifecycle events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimladder.book import EXTRACT_DATE, Book
from claimladder.operators import lifecycle
from claimladder.sources.sizing import materialize_if_oversized


def claim_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per claim with its milestones and time to close."""
    book = Book.at(spark, source)
    return lifecycle.claim_lifecycle(book.claims, book.transactions)


def open_claim_inventory(
    spark: SparkSession, source: str, *, cutoff: date = EXTRACT_DATE
) -> DataFrame:
    """Count open and closed claims at each month end, by accident year."""
    book = Book.at(spark, source)
    return lifecycle.open_claim_inventory(
        book.claims, book.transactions, book.calendar, cutoff
    )


def payment_claim_status(spark: SparkSession, source: str) -> DataFrame:
    """Add the claim status and last known reserve to each payment, to identify payments supported by neither."""
    book = Book.at(spark, source)
    return materialize_if_oversized(
        lifecycle.payment_claim_status(book.payments, book.transactions, book.reserves)
    )
