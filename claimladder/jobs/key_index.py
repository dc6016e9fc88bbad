"""Check batches for duplicate keys against a stored index of key counts, avoiding a full table scan."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.dates import date_literal
from claimladder.functions.keys import all_not_null
from claimladder.jobs.feeds import FEEDS, Feed, list_pending_months
from claimladder.operators.joins import union_by_name
from claimladder.session import run_concurrently
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Draft, Version, Warehouse

DUPLICATES_TABLE = "repeated_deliveries"

_DUPLICATES_SCHEMA = "source_name string, batch_month date, key_id string, key_date date, n_earlier long, n_rows long"


@dataclass(frozen=True)
class KeyIndex:
    """An index of row counts for each combination of `columns`, stored in `table`.

    As in the full-table checks, null single-column keys are ignored and composite keys use null-safe equality.
    A large index is bucketed and sorted, and partitioned by month if `month_of` names one of the columns. A batch then
    reads only its own months and writes only its own keys, and only the batch is shuffled.

    Batches are appended, unless `replaced_by` names an additional column: a batch row then replaces rows with the same
    key and value in that column. The index keeps a count per value, so the column must have low cardinality per key.
    """

    table: str
    columns: tuple[str, ...]
    month_of: str | None = None
    replaced_by: str | None = None

    def build(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Build the index from a full table. Returns `key`, `n_rows` and, if `replaced_by` is set, `parts`."""
        counts = materialized(self._counted(rows).selectExpr("*", "0L AS n_earlier"))
        return draft.replace(
            self.table, counts, ["key"], self.month_of and f"key.{self.month_of}"
        )

    def add_batch(self, draft: Draft, batch: DataFrame) -> DataFrame:
        """Add a batch to the index. Returns its keys with their row counts before (`n_earlier`) and after (`n_rows`)."""
        counts = self._counted(batch)
        previous_counts = draft.read(self.table, keys=counts.select("key")).select(
            "key", F.struct("*").alias("earlier")
        )
        counts = counts.join(previous_counts, "key", "left").withColumn(
            "n_earlier", coalesce_zero("earlier.n_rows")
        )
        if self.replaced_by:
            unchanged_parts = "filter(earlier.parts, old -> NOT exists(parts, new -> new.part <=> old.part))"
            counts = counts.withColumn(
                "parts", F.expr(f"nvl(concat(parts, {unchanged_parts}), parts)")
            )
            n_rows = F.expr(
                "aggregate(parts.n_rows, 0L, (total, more) -> total + more)"
            )
        else:
            n_rows = F.col("n_earlier") + F.col("n_rows")
        upserted = draft.upsert(
            self.table, counts.withColumn("n_rows", n_rows).drop("earlier"), ["key"]
        )
        return upserted.select("key.*", "n_earlier", "n_rows")

    def repeated(self, version: Version) -> DataFrame:
        """Return the duplicate keys that `check_unique` or `check_unique_combination` would find in the full table."""
        return version.read(self.table).filter("n_rows > 1").select("key.*", "n_rows")

    def _counted(self, rows: DataFrame) -> DataFrame:
        key = F.struct(*self.columns).alias("key")
        n_rows = F.count("*").alias("n_rows")
        rows = (
            rows if len(self.columns) > 1 else rows.filter(all_not_null(*self.columns))
        )
        if not self.replaced_by:
            return rows.groupBy(key).agg(n_rows)
        part_counts = rows.groupBy(key, F.col(self.replaced_by).alias("part")).agg(
            n_rows
        )
        return part_counts.groupBy("key").agg(
            *sum_columns("n_rows"),
            F.collect_list(F.struct("part", "n_rows")).alias("parts"),
        )


# Each feed is copied with its index as the target table, so that the index has a separate watermark.
_KEY_INDEXES = {
    feed: KeyIndex(feed.table, feed.keys, feed.month_of)
    for feed in (
        replace(base_feed, table=f"{base_feed.table}_key_counts") for base_feed in FEEDS
    )
}


def _check_batch(book: Book, draft: Draft, feed: Feed, month: date) -> DataFrame:
    feed.advance(book, draft, month)
    duplicates = (
        _KEY_INDEXES[feed]
        .add_batch(draft, feed.batch(book, month))
        .filter("n_rows > 1")
    )
    return duplicates.select(
        F.lit(feed.raw_table).alias("source_name"),
        date_literal(month).alias("batch_month"),
        F.col(feed.keys[0]).alias("key_id"),
        F.expr(feed.month_of or "date(NULL)").alias("key_date"),
        *("n_earlier", "n_rows"),
    )


def repeated_deliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List each batch's duplicate keys: those that would fail the uniqueness checks if batches were simply appended.

    These are the resent and corrected claims, payments and snapshots. `n_earlier` counts the key's raw rows and earlier
    deliveries, and `n_rows` also includes the batch. The raw tables are read once, to build the indexes, and each month
    is one commit, so a later run checks only the new batches.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, DUPLICATES_TABLE)
    if DUPLICATES_TABLE not in warehouse.version().tables:
        with warehouse.draft() as draft:
            build_tasks = [
                partial(index.build, draft, book.source(feed.raw_table))
                for feed, index in _KEY_INDEXES.items()
            ]
            run_concurrently(spark, build_tasks)
            draft.create(DUPLICATES_TABLE, _DUPLICATES_SCHEMA)
    for month in list_pending_months(book, warehouse.version(), list(_KEY_INDEXES)):
        with warehouse.draft() as draft:
            check_tasks = [
                partial(_check_batch, book, draft, feed, month) for feed in _KEY_INDEXES
            ]
            draft.append(
                DUPLICATES_TABLE, union_by_name(run_concurrently(spark, check_tasks))
            )
    return warehouse.read(DUPLICATES_TABLE)
