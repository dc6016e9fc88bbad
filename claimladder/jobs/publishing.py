"""Quarantine invalid rows, and publish marts only if the data quality checks pass (write-audit-publish)."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import sum_columns
from claimladder.jobs import catalog
from claimladder.jobs.marts import MartBuilder
from claimladder.jobs.quality import check_book, build_metrics_lookup
from claimladder.operators.faults import row_identity_columns
from claimladder.operators.grading import verdict
from claimladder.operators.joins import union_by_name
from claimladder.operators.rules import PARENTS, row_conditions
from claimladder.operators.screening import CONTESTED, validate_rows, resolve_duplicates
from claimladder.session import run_concurrently
from claimladder.sources.schemas import BOOK_TABLES, MARTS, RAW_SCHEMAS
from claimladder.sources.sizing import materialize_if_oversized, limit_partition_sizes
from claimladder.sources.warehouse import Draft, Warehouse

# Parent tables are validated before their children; tables at the same level do not depend on each other.
_DEPENDENCY_LEVELS = (
    ("raw_policy", "raw_transactions"),
    ("raw_exposure", "raw_claims"),
    ("raw_payments", "raw_reserve_snapshot"),
)
_CANDIDATE, _LIVE = "candidate_", "live_"
_ACCEPTED_TABLES = {name: f"{name}_accepted" for name in BOOK_TABLES}


def _split(book: Book, draft: Draft, name: str) -> None:
    """Split a table into accepted and rejected rows in one pass. Only potential duplicates are reread and compared."""
    parent_df = (
        draft.read(_ACCEPTED_TABLES[PARENTS[name][1]]) if name in PARENTS else None
    )
    accepted_table = _ACCEPTED_TABLES[name]
    rejected_table = f"{name}_rejected"
    duplicates_table = f"{name}_contested"
    columns = RAW_SCHEMAS[name].names
    output_columns = {
        accepted_table: columns,
        rejected_table: [*columns, "reason", "n_rows"],
    }
    destination = (
        F.when(F.isnull("reason"), accepted_table)
        .when(F.col("reason") == CONTESTED, duplicates_table)
        .otherwise(rejected_table)
    )
    validated_df = validate_rows(book.source(name), name, parent_df).selectExpr(
        "*", "1L AS n_rows"
    )
    routed = draft.route(
        validated_df,
        destination,
        output_columns | {duplicates_table: columns},
        watched=row_conditions(name),
    )
    if draft.tables.pop(duplicates_table)["folders"]:
        draft.route(
            resolve_duplicates(routed[duplicates_table], name),
            destination,
            output_columns,
            append=True,
            watched=row_conditions(name),
        )


def quarantine_invalid_rows(book: Book, warehouse: Warehouse) -> Book:
    """Overwrite each table's `<name>_accepted` and `<name>_rejected`, and return a book of the accepted rows."""
    with warehouse.draft() as draft, limit_partition_sizes(warehouse.spark):
        for level in _DEPENDENCY_LEVELS:
            run_concurrently(
                warehouse.spark, [partial(_split, book, draft, name) for name in level]
            )
    return book.with_sources(
        {name: draft.read(table) for name, table in _ACCEPTED_TABLES.items()}
    )


def quarantine_bad_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the raw tables into accepted and rejected rows. Returns rejected row counts by source, key and reason."""
    warehouse = Warehouse.open(spark, target, "quarantine_bad_rows")
    quarantine_invalid_rows(Book.at(spark, source), warehouse)
    version = warehouse.version()
    rejected = (
        version.read(f"{name}_rejected").select(
            *row_identity_columns(name), "reason", "n_rows"
        )
        for name in BOOK_TABLES
    )
    return materialize_if_oversized(
        union_by_name(rejected)
        .groupBy("source_name", "row_key", "reason")
        .agg(*sum_columns("n_rows"))
    )


def _total_ultimate(draft: Draft, mart: str) -> Column:
    if mart not in draft.tables:
        return F.lit(None).cast("double")
    return draft.read(mart).agg(F.sum("ultimate_loss")).scalar()


def publish_if_valid(
    book: Book,
    warehouse: Warehouse,
    tables: Mapping[str, str] | None = None,
    on_success: Callable[[Draft], None] | None = None,
) -> DataFrame:
    """Build candidate marts and publish all six atomically, unless a check reports an error.

    The candidates and the check report are kept either way, so a blocked attempt can be investigated. `tables` maps
    the book's stored sources to their warehouse tables, and the `on_success` callback can add changes to the commit
    that publishes the marts. Returns the attempt's row of `publish_attempts`.
    """
    with warehouse.draft() as draft:
        attempt = draft.marks["publish_attempt"] = (
            draft.marks.get("publish_attempt", 0) + 1
        )
        for name in MARTS:
            draft.tables.pop(_CANDIDATE + name, None)
        builder = MartBuilder(book, draft, _CANDIDATE, is_watched=True)
        report = check_book(
            warehouse.spark,
            book,
            builder.store_all,
            build_metrics_lookup(draft, tables or {}, _CANDIDATE),
        )
        outcome = verdict(
            draft.append(
                "publish_reports", report.select(F.lit(attempt).alias("attempt"), "*")
            )
        )
        if outcome.first().passed:
            for name in MARTS:
                draft.promote(_CANDIDATE + name, name)
            if on_success:
                on_success(draft)
        summary = outcome.select(
            F.lit(attempt).alias("attempt"),
            "n_errors",
            "n_warnings",
            F.col("passed").alias("published"),
            _total_ultimate(draft, _CANDIDATE + "ultimate_loss").alias(
                "candidate_ultimate"
            ),
            _total_ultimate(draft, "ultimate_loss").alias("live_ultimate"),
        )
        return draft.append("publish_attempts", summary)


def gated_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Publish marts built from the accepted rows, then try to replace them with marts built from the unfiltered book.

    With a `namespace`, each successful attempt updates its views and marts; a blocked attempt leaves them unchanged.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "gated_publish")

    def publish_to_catalog(tables: Mapping[str, str], draft: Draft) -> None:
        """Publish views over the accepted tables under separate live names, so the next validation run won't affect them."""
        for table in tables.values():
            draft.promote(table, _LIVE + table)
        catalog.publish_on_commit(
            draft,
            namespace,
            source,
            {name: _LIVE + table for name, table in tables.items()},
        )

    attempts = [
        (quarantine_invalid_rows(book, warehouse), _ACCEPTED_TABLES),
        (book, {}),
    ]
    return union_by_name(
        [
            publish_if_valid(
                candidate_book, warehouse, tables, partial(publish_to_catalog, tables)
            )
            for candidate_book, tables in attempts
        ]
    )
