"""Data quality checks on the raw tables, and reconciliations between those tables and the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimladder.book import EXTRACT_DATE, Book
from claimladder.operators import (
    faults,
    ledger,
    reconciliation,
    repairs,
    rules,
    snapshots,
)


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find raw rows that are missing a required value."""
    return faults.find_missing_values(Book.at(spark, source).source)


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate single-column and composite keys, distinguishing exact duplicates from conflicting records."""
    return faults.find_duplicate_keys(Book.at(spark, source).source)


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Find categorical values that are not among their column's accepted values."""
    return faults.find_invalid_categories(Book.at(spark, source).source)


def check_relationship(spark: SparkSession, source: str) -> DataFrame:
    """Find orphan foreign keys: policy numbers and claim ids with no parent record."""
    return faults.find_orphan_keys(Book.at(spark, source).source)


def orphan_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Find existing keys within one edit of each orphan policy number or claim id."""
    return faults.find_repair_candidates(Book.at(spark, source).source)


def orphan_repair_effect(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how repairing mistyped claim ids would change each accident year's paid, reserve and ultimate amounts.

    Only ids with a unique nearest candidate are repaired. `max_distance` 0 fixes case and leading or trailing spaces;
    1 also fixes a single typo. Repaired rows are added to the claim's existing rows unless they precede its accident
    month. Policy numbers are not repaired because no triangle depends on them.
    """
    book = Book.at(spark, source)
    claim_fks = {
        name: (column, parent)
        for name, (column, parent) in rules.PARENTS.items()
        if parent == "raw_claims"
    }
    movements = ledger.build_movements(book.payments, book.reserves, book.calendar)
    entries = repairs.entries_by_distance(
        book.claims, movements, faults.find_repair_candidates(book.source, claim_fks)
    )
    return repairs.repair_effect(entries, book.calendar)


def check_non_negative(spark: SparkSession, source: str) -> DataFrame:
    """Find negative amounts and report the severity level of each violation."""
    return faults.find_negative_amounts(Book.at(spark, source).source)


def check_date_order(spark: SparkSession, source: str) -> DataFrame:
    """Find policies that expire on or before inception, and claims reported before their accident date."""
    return faults.find_date_order_violations(Book.at(spark, source).source)


def check_expression(spark: SparkSession, source: str) -> DataFrame:
    """Find rows that violate a plausibility rule, such as an impossible age or exposure outside the policy term."""
    return faults.find_implausible_rows(Book.at(spark, source).source)


def duplicate_claims(
    spark: SparkSession,
    source: str,
    *,
    max_chance_matches: float = reconciliation.MAX_CHANCE_MATCHES
) -> DataFrame:
    """Find duplicate claims for the same loss, excluding chance matches explained by the policy's claim volume."""
    return reconciliation.find_duplicate_claims(
        Book.at(spark, source).claims, max_chance_matches
    )


def uncovered_claims(spark: SparkSession, source: str) -> DataFrame:
    """Find claims whose policy was not in force on the accident date, with their paid amounts."""
    book = Book.at(spark, source)
    return reconciliation.find_uncovered_claims(
        book.claims, book.policies, book.payments
    )


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile all payments to the triangles, reporting the reason for any exclusions."""
    book = Book.at(spark, source)
    return reconciliation.payment_reconciliation(
        book.payments, book.claims, book.calendar
    )


def exposure_reconciliation(
    spark: SparkSession, source: str, *, cutoff: date = EXTRACT_DATE
) -> DataFrame:
    """Find policy-months whose booked premium differs from the earned premium implied by the policy terms."""
    book = Book.at(spark, source)
    return reconciliation.exposure_reconciliation(
        book.policies, book.exposure, book.calendar, cutoff
    )


def snapshot_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find ranges of consecutive months missing from each claim's reserve history."""
    return snapshots.find_snapshot_gaps(Book.at(spark, source).reserves)
