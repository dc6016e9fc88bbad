"""Merge month-end deliveries into stored tables, one batch per commit.

Each batch is committed atomically with its watermark, so a restarted job neither skips a batch nor applies one
twice. The commit also records a fingerprint of the batch, which is used to detect late-arriving deliveries.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.dates import date_literal, in_months
from claimladder.functions.keys import all_not_null, any_null
from claimladder.operators.upserts import latest_per_key
from claimladder.session import run_concurrently
from claimladder.sources.schemas import RAW_SCHEMAS
from claimladder.sources.warehouse import ConcurrentCommit, Draft, Version, Warehouse


class LateDeliveries(RuntimeError):
    """Raised when a batch has changed since it was merged."""


@dataclass(frozen=True)
class Feed:
    """An incremental source, the raw table used for its initial load and the target table it is merged into.

    If one of the keys is a date, `month_of` names it, and a large table is partitioned by the month of that column.
    """

    name: str
    raw_table: str
    table: str
    keys: tuple[str, ...]
    month_of: str | None = None

    @property
    def mark(self) -> str:
        return f"{self.table}_merged_through"

    @property
    def contents_mark(self) -> str:
        return f"{self.table}_merged_batches"

    def batch(self, book: Book, month: date) -> DataFrame:
        return book.source(self.name).filter(
            F.col("batch_month") == date_literal(month)
        )

    def winners(self, deliveries: DataFrame) -> DataFrame:
        """Return the latest delivery for each non-null key, in the target table's schema."""
        latest = latest_per_key(
            deliveries.filter(all_not_null(*self.keys)), self.keys, "delivery_id"
        )
        return latest.select(*RAW_SCHEMAS[self.raw_table].names, "batch_month")

    def advance(self, book: Book, draft: Draft, month: date) -> None:
        """Advance the watermark to `month` and record batch fingerprints. Raises if another run already merged it."""
        if draft.marks.get(self.mark, "") >= month.isoformat():
            raise ConcurrentCommit(
                f"{self.name} has meanwhile been merged through {draft.marks[self.mark]}"
            )
        fingerprints = {
            batch.isoformat(): fingerprint
            for batch, fingerprint in book.batches(self.name).items()
            if batch <= month
        }
        draft.marks[self.contents_mark] = fingerprints | draft.marks.get(
            self.contents_mark, {}
        )
        draft.marks[self.mark] = month.isoformat()

    def refuse_late_deliveries(self, book: Book, version: Version) -> None:
        """Raise `LateDeliveries` if a merged batch has changed. Removing a whole batch from the feed is allowed."""
        if self.contents_mark not in version.marks:
            return
        for month, fingerprint in book.batches(self.name).items():
            merged_fingerprint = version.marks[self.contents_mark].get(
                month.isoformat(), [0]
            )
            if (
                month.isoformat() <= version.marks[self.mark]
                and fingerprint != merged_fingerprint
            ):
                raise LateDeliveries(
                    f"{month:%Y-%m} was merged with {merged_fingerprint[0]} deliveries of {self.name}, which now holds {fingerprint[0]}"
                    " that are not all the same. Deliver late ones under the batch_month of an open month."
                )

    def set_aside(self, draft: Draft, deliveries: DataFrame) -> None:
        draft.append(f"{self.name}_quarantine", deliveries.filter(any_null(self.keys)))

    def merge(self, book: Book, draft: Draft, month: date) -> DataFrame:
        """Upsert a month's batch and quarantine deliveries with a null key. Returns the upserted rows."""
        self.advance(book, draft, month)
        deliveries = self.batch(book, month)
        upsert = partial(draft.upsert, self.table, self.winners(deliveries), self.keys)
        return run_concurrently(
            draft.spark, [upsert, partial(self.set_aside, draft, deliveries)]
        )[0]


CLAIMS = Feed("claim_feed", "raw_claims", "claims", ("claim_id",))
PAYMENTS = Feed("payment_feed", "raw_payments", "payments", ("payment_id",))
RESERVES = Feed(
    "reserve_feed",
    "raw_reserve_snapshot",
    "reserves",
    ("claim_id", "valuation_date"),
    "valuation_date",
)
FEEDS = (CLAIMS, PAYMENTS, RESERVES)
MERGED_TABLES = {feed.raw_table: feed.table for feed in FEEDS}


def reset_tables(book: Book, draft: Draft, feeds: Sequence[Feed]) -> None:
    """Fully reload the target tables from the raw tables and clear their watermarks, so every batch is pending."""

    def reset_table(feed: Feed) -> None:
        raw_df = book.source(feed.raw_table).selectExpr(
            "*", "date(NULL) AS batch_month"
        )
        draft.replace(feed.table, raw_df, feed.keys, feed.month_of)
        for mark in (feed.mark, feed.contents_mark):
            draft.marks.pop(mark, None)

    run_concurrently(draft.spark, [partial(reset_table, feed) for feed in feeds])


def initialize_tables(book: Book, warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Create any target tables that do not exist yet."""
    version = warehouse.version()
    if missing := [feed for feed in feeds if feed.table not in version.tables]:
        with warehouse.draft() as draft:
            reset_tables(book, draft, missing)


class MergedBook(Book):
    """A book that reads the merged tables in place of the raw ones, pruning by key or month where the layout allows."""

    def __init__(self, book: Book, version: Version):
        self._stored = version
        self._tables = {
            name: table
            for name, table in MERGED_TABLES.items()
            if table in version.tables
        }
        super().__init__(
            lambda name: self._read(name) if name in self._tables else book.source(name)
        )

    def reserves_in(self, months: Collection[date]) -> DataFrame:
        if RESERVES.raw_table not in self._tables:
            return super().reserves_in(months)
        return self._read(RESERVES.raw_table, months=months).filter(
            in_months(RESERVES.month_of, months)
        )

    def holding(self, name: str, keys: DataFrame) -> DataFrame:
        return (
            self._read(name, keys=keys) if name in self._tables else self.source(name)
        )

    def _read(
        self,
        name: str,
        keys: DataFrame | None = None,
        months: Collection[date] | None = None,
    ) -> DataFrame:
        return self._stored.read(self._tables[name], keys=keys, months=months).drop(
            "batch_month"
        )


def list_batch_months(book: Book, feeds: Sequence[Feed]) -> list[date]:
    return sorted({month for feed in feeds for month in book.batches(feed.name)})


def list_pending_months(
    book: Book, version: Version, feeds: Sequence[Feed]
) -> list[date]:
    """Return the months in which any feed has an unmerged batch, in ascending order.

    Raises `LateDeliveries` if a merged month has gained deliveries, which would otherwise never be applied.
    """
    watermarks = {version.marks.get(feed.mark, "") for feed in feeds}
    if len(watermarks) > 1:
        raise ValueError(
            f"The tables in {version.root} have been merged through different months by other jobs."
        )
    for feed in feeds:
        feed.refuse_late_deliveries(book, version)
    return [
        month
        for month in list_batch_months(book, feeds)
        if month.isoformat() > max(watermarks)
    ]


def merge_month(
    book: Book, draft: Draft, feeds: Sequence[Feed], month: date
) -> dict[Feed, DataFrame]:
    """Merge one month of several feeds concurrently, and return the upserted rows for each feed."""
    return dict(
        zip(
            feeds,
            run_concurrently(
                draft.spark, [partial(feed.merge, book, draft, month) for feed in feeds]
            ),
        )
    )


def merge_pending_batches(book: Book, warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Merge every pending batch, regardless of the age of its records, and return the target table."""
    initialize_tables(book, warehouse, [feed])
    for month in list_pending_months(book, warehouse.version(), [feed]):
        with warehouse.draft() as draft:
            feed.merge(book, draft, month)
    return warehouse.read(feed.table)


def merge_reserves(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge new and restated snapshots into the stored reserve history, and return it."""
    return merge_pending_batches(
        Book.at(spark, source),
        Warehouse.open(spark, target, "merge_reserves"),
        RESERVES,
    )


def merge_claims(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge new and corrected claims. Returns the target table with each claim's change type and delivery count."""
    book = Book.at(spark, source)
    merged = merge_pending_batches(
        book, Warehouse.open(spark, target, "merge_claims"), CLAIMS
    )
    record = F.struct(*RAW_SCHEMAS[CLAIMS.raw_table].names)
    delivered_claims = (
        book.source(CLAIMS.name)
        .groupBy("claim_id")
        .agg(F.count("*").alias("n_deliveries"))
        .join(
            book.source(CLAIMS.raw_table).select("claim_id", record.alias("original")),
            "claim_id",
            "left",
        )
    )
    change_type = (
        F.when(
            F.isnull("n_deliveries") | record.eqNullSafe(F.col("original")), "unchanged"
        )
        .when(F.isnull("original"), "inserted")
        .otherwise("updated")
    )
    report = merged.join(delivered_claims, "claim_id", "left").withColumn(
        "change_type", change_type
    )
    return report.drop("original").fillna(0, ["n_deliveries"])
