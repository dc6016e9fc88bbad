"""Maintain SCD Type 2 history for claims, payments and reserve snapshots, with validity ranges by month-end close.

Each history uses two tables: current versions, which batches upsert, and expired versions, which are append-only. A
batch therefore writes only the rows that it changes.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.dates import date_literal
from claimladder.jobs.feeds import FEEDS, Feed, initialize_tables, list_pending_months
from claimladder.operators.joins import union_by_name
from claimladder.session import run_concurrently
from claimladder.sources.schemas import RAW_SCHEMAS
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Draft, Version, Warehouse


def _expired_table_name(feed: Feed) -> str:
    return f"{feed.table}_ended"


def _record_batch_history(book: Book, draft: Draft, feed: Feed, month: date) -> None:
    """Upsert a batch and expire the versions it replaces, skipping rows identical to their key's only current version."""
    feed.advance(book, draft, month)
    keys = list(feed.keys)
    record = F.struct(*RAW_SCHEMAS[feed.raw_table].names)
    deliveries = feed.batch(book, month)
    current = materialized(draft.read(feed.table, keys=deliveries.select(*keys)))
    current_by_key = current.groupBy(*keys).agg(
        F.when(F.count("*") == 1, F.first(record)).alias("sole")
    )
    changes = (
        feed.winners(deliveries)
        .join(current_by_key, keys, "left")
        .filter(~record.eqNullSafe(F.col("sole")))
    )
    upserted = draft.upsert(feed.table, changes.drop("sole"), keys)
    draft.append(
        _expired_table_name(feed),
        current.join(upserted, keys, "left_semi").withColumn(
            "valid_to", date_literal(month)
        ),
    )
    feed.set_aside(draft, deliveries)


def read_row_versions(version: Version, feed: Feed) -> DataFrame:
    """Read all row versions with `valid_from` (null for raw rows) and `valid_to` (null for current rows)."""
    current = version.read(feed.table).selectExpr("*", "date(NULL) AS valid_to")
    expired = (
        [version.read(_expired_table_name(feed))]
        if _expired_table_name(feed) in version.tables
        else []
    )
    columns = RAW_SCHEMAS[feed.raw_table].names
    return union_by_name([current, *expired]).selectExpr(
        "batch_month AS valid_from", "valid_to", *columns
    )


def _is_valid_at(as_of: date) -> Column:
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= date_literal(as_of))
    return has_started & (
        F.isnull("valid_to") | (F.col("valid_to") > date_literal(as_of))
    )


def read_tables_as_of(version: Version, as_of: date) -> dict[str, DataFrame]:
    """Read the three raw tables as of a completed close. Pass them to `Book.with_sources` to reproduce past results."""
    return {
        feed.raw_table: read_row_versions(version, feed)
        .filter(_is_valid_at(as_of))
        .drop("valid_from", "valid_to")
        for feed in FEEDS
    }


def record_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Apply pending batches to the history tables. Returns all row versions, or those valid at the close `as_of`.

    Each month is one commit, so an interrupted run resumes at the first unrecorded batch.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "record_history")
    initialize_tables(book, warehouse, FEEDS)
    for month in list_pending_months(book, warehouse.version(), FEEDS):
        with warehouse.draft() as draft:
            run_concurrently(
                spark,
                [
                    partial(_record_batch_history, book, draft, feed, month)
                    for feed in FEEDS
                ],
            )
    version = warehouse.version()
    history = union_by_name(
        read_row_versions(version, feed).select(
            F.lit(feed.raw_table).alias("source_name"), "*"
        )
        for feed in FEEDS
    )
    return history.filter(_is_valid_at(as_of)) if as_of else history
