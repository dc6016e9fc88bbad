"""Month-end jobs on the merged tables: the monthly close and incremental updates to the paid triangle."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.dates import date_literal, in_months
from claimladder.jobs import catalog
from claimladder.jobs.feeds import (
    CLAIMS,
    FEEDS,
    MERGED_TABLES,
    PAYMENTS,
    MergedBook,
    initialize_tables,
    merge_month,
    list_pending_months,
)
from claimladder.jobs.marts import MartBuilder
from claimladder.jobs.restating import ledger_by_batch
from claimladder.operators import chain_ladder, ledger, triangles
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import union_by_name
from claimladder.session import run_concurrently
from claimladder.sources.names import namespace_of
from claimladder.sources.scratch import checkpointed
from claimladder.sources.warehouse import Draft, Version, Warehouse

CLOSE_HISTORY = "close_history"
CLOSE_LEDGER = "close_ledger"
PAID_LEDGER = "paid_ledger"

_POSTED_INDEX_MARK = "paid_ledger_index"
_CLOSE_LEDGER_MARK = "close_ledger_basis"
_MARTS_MARK = "marts_closed_through"
_CLOSE_HISTORY_SCHEMA = "batch_month date, accident_year int, paid_to_date double, reserve_amount double, ultimate_loss double"


def _get_price_index(calendar: Calendar) -> dict[str, float]:
    return {month.isoformat(): factor for month, factor in calendar.inflation.items()}


def _reprice_ledger(
    entries: DataFrame, book: Book, posted_index: Mapping[str, float]
) -> DataFrame:
    """Return the ledger with payments reposted for months whose price index differs from `posted_index`."""
    months = {
        date.fromisoformat(month)
        for month, _ in _get_price_index(book.calendar).items() ^ posted_index.items()
    }
    base_df = entries.withColumn(
        "paid_cents",
        F.when(in_months("month", months), 0).otherwise(F.col("paid_cents")),
    )
    repriced_df = ledger.paid_movements(
        book.payments.filter(in_months("payment_date", months)), book.calendar
    )
    return union_by_name([base_df, ledger.posted_entries(book.claims, repriced_df)])


def _build_close_entries(
    book: Book, version: Version, batches: Sequence[date], valued: Sequence[date]
) -> DataFrame:
    """Return cohort totals for the stored tables (with a null `batch_month`) and the deltas for each pending batch.

    The first close posts the full history. Later closes reuse the stored ledger and post only the months that
    are repriced or newly valued.
    """
    merged = MergedBook(book, version)
    basis = version.marks.get(_CLOSE_LEDGER_MARK)
    if not basis or basis["closed"] != version.marks.get(CLAIMS.mark):
        return ledger_by_batch(merged, batches, valued, with_start=True)
    retained_months = set(valued) & set(map(date.fromisoformat, basis["valued"]))
    balance = F.when(
        in_months("month", retained_months), F.col("reserve_cents")
    ).otherwise(0)
    carryover_df = _reprice_ledger(
        version.read(CLOSE_LEDGER).withColumn("reserve_cents", balance),
        merged,
        basis["index"],
    )
    new_months = set(valued) - retained_months
    new_reserves_df = ledger.posted_entries(
        merged.claims,
        ledger.reserve_movements(merged.reserves_in(new_months), new_months),
    )
    build_baseline = partial(
        checkpointed,
        ledger.cohort_totals(union_by_name([carryover_df, new_reserves_df])),
    )
    return union_by_name(
        run_concurrently(
            version.spark,
            [build_baseline, partial(ledger_by_batch, merged, batches, valued)],
        )
    )


def _restate(draft: Draft, cohorts: DataFrame, calendar: Calendar, month: date) -> None:
    triangle = chain_ladder.repartition_by_segment(
        draft.replace(
            "incurred_triangle", triangles.incurred_triangle(cohorts, calendar)
        )
    )
    factors = chain_ladder.mean_factors(triangle)
    ultimates = chain_ladder.ultimate_loss(triangle, factors)
    close_df = (
        triangles.position_at(cohorts, month)
        .join(
            F.broadcast(ultimates.select("accident_year", "ultimate_loss")),
            "accident_year",
            "left",
        )
        .select(date_literal(month).alias("batch_month"), "*")
    )
    tables = {
        "cumulative_ldf_to_ultimate": factors,
        "chain_ladder_ultimate": ultimates,
        CLOSE_LEDGER: cohorts,
    }
    run_concurrently(
        draft.spark,
        [
            partial(draft.replace_all, tables),
            partial(draft.append, CLOSE_HISTORY, close_df),
        ],
    )


def _refresh_stale_marts(book: Book, warehouse: Warehouse) -> None:
    marks = warehouse.version().marks
    if marks.get(_MARTS_MARK) != marks.get(CLAIMS.mark, ""):
        with warehouse.draft() as draft:
            MartBuilder(MergedBook(book, draft), draft).store_all()
            draft.marks[_MARTS_MARK] = draft.marks.get(CLAIMS.mark, "")


def month_end_close(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_months: int | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Close the open months in order, up to `max_months` if given, and return the close history.

    Each close merges the month's three feeds and restates the triangle, factors and ultimates in a single
    commit. Later deliveries never change an earlier close, and deliveries for a closed month are rejected. With a
    `namespace`, the six marts are then rebuilt and published along with views over the merged tables.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "month_end_close")
    initialize_tables(book, warehouse, FEEDS)
    if months := list_pending_months(book, warehouse.version(), FEEDS)[:max_months]:
        valuation_months = [*book.calendar.decembers, *months]
        basis = {
            "index": _get_price_index(book.calendar),
            "valued": [month.isoformat() for month in valuation_months],
        }
        entries_df = _build_close_entries(
            book, warehouse.version(), months, valuation_months
        ).coalesce(1)
        for month in months:
            as_of_df = entries_df.filter(
                F.isnull("batch_month") | (F.col("batch_month") <= date_literal(month))
            )
            with warehouse.draft() as draft:
                restate = partial(
                    _restate,
                    draft,
                    ledger.cohort_totals(as_of_df),
                    book.calendar,
                    month,
                )
                run_concurrently(
                    spark, [partial(merge_month, book, draft, FEEDS, month), restate]
                )
                draft.marks[_CLOSE_LEDGER_MARK] = basis | {"closed": month.isoformat()}
    if namespace_of(warehouse.version(), namespace):
        _refresh_stale_marts(book, warehouse)
        catalog.publish(warehouse, namespace, source, MERGED_TABLES)
    version = warehouse.version()
    return (
        version.read(CLOSE_HISTORY)
        if CLOSE_HISTORY in version.tables
        else spark.createDataFrame([], _CLOSE_HISTORY_SCHEMA)
    )


def _store_paid_triangle(draft: Draft, entries: DataFrame, calendar: Calendar) -> None:
    cohorts = draft.replace(PAID_LEDGER, ledger.cohort_totals(entries))
    draft.replace(
        "paid_triangle", triangles.paid_triangle(cohorts.coalesce(1), calendar)
    )


def _apply_price_index_changes(book: Book, warehouse: Warehouse) -> None:
    """Post payments for months with a new or revised price index. The first run posts all months."""
    posted_index = warehouse.version().marks.get(_POSTED_INDEX_MARK)
    if _get_price_index(book.calendar) == posted_index:
        return
    with warehouse.draft() as draft:
        merged = MergedBook(book, draft)
        entries = (
            ledger.opening_entries(merged.claims)
            if posted_index is None
            else draft.read(PAID_LEDGER)
        )
        _store_paid_triangle(
            draft, _reprice_ledger(entries, merged, posted_index or {}), book.calendar
        )
        draft.marks[_POSTED_INDEX_MARK] = _get_price_index(book.calendar)
        if posted_index is None:
            draft.promote("paid_triangle", "starting_paid_triangle")


def incremental_paid_triangle(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the stored paid triangle one batch at a time, and return it joined with its initial amounts."""
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "incremental_paid_triangle")
    feeds = (CLAIMS, PAYMENTS)
    calendar = book.calendar
    initialize_tables(book, warehouse, feeds)
    _apply_price_index_changes(book, warehouse)
    if months := list_pending_months(book, warehouse.version(), feeds):
        deltas_df = ledger_by_batch(MergedBook(book, warehouse.version()), months)
        for month in months:
            with warehouse.draft() as draft:
                entries = union_by_name(
                    [
                        draft.read(PAID_LEDGER),
                        deltas_df.filter(F.col("batch_month") == date_literal(month)),
                    ]
                )
                restate = partial(
                    _store_paid_triangle, draft, entries.coalesce(1), calendar
                )
                run_concurrently(
                    spark, [partial(merge_month, book, draft, feeds, month), restate]
                )
    version = warehouse.version()
    join_keys = ["accident_year", "dev_month"]
    baseline_df = version.read("starting_paid_triangle").selectExpr(
        *join_keys, "paid_to_date AS paid_before"
    )
    return version.read("paid_triangle").join(baseline_df, join_keys, "left")
