"""Load the payments table incrementally, using a high-water mark on the payment date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.dates import date_literal, in_months
from claimladder.jobs.feeds import PAYMENTS, initialize_tables, list_pending_months
from claimladder.session import run_concurrently
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Draft, Version, Warehouse

OUTCOMES_TABLE = "payment_outcomes"

# Caches the latest payment date, keyed by the table's last folder so that a write by any other job invalidates it.
_HIGH_WATER_MARK = "payments_latest_dates"


def _get_latest_payment_date(payments: DataFrame) -> date | None:
    return payments.agg(F.max("payment_date")).first()[0]


def _compute_high_water_mark(
    draft: Draft, upserted: DataFrame, previous_mark: date | None
) -> date | None:
    """Return the table's latest payment date after a batch.

    The mark can decrease, because a correction may move the latest payment to an earlier date. The table is read only
    when that is possible, and only from the batch's latest date onward.
    """
    batch_max_date = _get_latest_payment_date(upserted)
    if batch_max_date is None:
        return previous_mark
    if previous_mark is None or batch_max_date >= previous_mark:
        return batch_max_date
    return _get_latest_payment_date(
        draft.read(PAYMENTS.table).filter(
            F.col("payment_date") >= date_literal(batch_max_date)
        )
    )


def _with_threshold(
    deliveries: DataFrame, high_water_mark: date | None, lookback_days: int
) -> DataFrame:
    threshold = (
        F.date_sub(date_literal(high_water_mark), lookback_days)
        if high_water_mark
        else F.lit(None).cast("date")
    )
    return deliveries.withColumn("threshold_date", threshold).selectExpr(
        "*", "threshold_date IS NULL OR payment_date > threshold_date AS qualifies"
    )


def _classify_deliveries(deliveries: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Assign each delivery an outcome, given `threshold_date`, `qualifies` and the ids that existed before the batch."""
    latest_deliveries = (
        deliveries.filter("qualifies")
        .groupBy("payment_id")
        .agg(F.max("delivery_id").alias("delivery_id"))
    )
    id_lookup = existing_ids.selectExpr("payment_id", "true AS known").distinct()
    upsert_outcomes = latest_deliveries.join(
        id_lookup, "payment_id", "left"
    ).selectExpr("delivery_id", "IF(known, 'updated', 'inserted') AS outcome")
    skip_reason = "CASE WHEN qualifies THEN 'superseded' WHEN payment_date IS NULL THEN 'undated' ELSE 'too_late' END"
    return deliveries.join(upsert_outcomes, "delivery_id", "left").selectExpr(
        "delivery_id",
        "batch_month",
        "payment_id",
        "threshold_date",
        f"coalesce(outcome, {skip_reason}) AS outcome",
    )


def _find_redelivered_ids(
    book: Book, version: Version, months: list[date]
) -> DataFrame:
    """Return the existing payment ids that reappear in any pending batch, using a single table scan."""
    incoming_ids = (
        book.source(PAYMENTS.name)
        .filter(in_months("batch_month", months))
        .select("payment_id")
    )
    return materialized(
        version.read(PAYMENTS.table, keys=incoming_ids).select("payment_id").distinct()
    )


def _apply_batch(
    book: Book,
    draft: Draft,
    month: date,
    lookback_days: int,
    existing_ids: DataFrame | None,
) -> DataFrame:
    PAYMENTS.advance(book, draft, month)
    cached_mark = draft.marks.get(_HIGH_WATER_MARK, {}).get(
        draft.folders(PAYMENTS.table)[-1]
    )
    high_water_mark = (
        date.fromisoformat(cached_mark)
        if cached_mark
        else _get_latest_payment_date(draft.read(PAYMENTS.table))
    )
    deliveries = _with_threshold(
        PAYMENTS.batch(book, month), high_water_mark, lookback_days
    )
    write_tasks = [
        partial(
            draft.upsert,
            PAYMENTS.table,
            PAYMENTS.winners(deliveries.filter("qualifies")),
            PAYMENTS.keys,
        )
    ]
    if existing_ids is not None:
        write_tasks.append(
            partial(
                draft.append,
                OUTCOMES_TABLE,
                _classify_deliveries(deliveries, existing_ids),
            )
        )
    upserted = run_concurrently(draft.spark, write_tasks)[0]
    if high_water_mark := _compute_high_water_mark(draft, upserted, high_water_mark):
        draft.marks[_HIGH_WATER_MARK] = {
            draft.folders(PAYMENTS.table)[-1]: high_water_mark.isoformat()
        }
    return upserted


def load_new_payments(
    book: Book, warehouse: Warehouse, lookback_days: int = 0, audit: bool = False
) -> None:
    """Upsert deliveries dated after the high-water mark minus `lookback_days`, one batch at a time.

    If the table has no payment dates, every delivery qualifies. With `audit`, each delivery's outcome is also stored.
    """
    initialize_tables(book, warehouse, [PAYMENTS])
    months = list_pending_months(book, warehouse.version(), [PAYMENTS])
    existing_ids = (
        _find_redelivered_ids(book, warehouse.version(), months)
        if audit and months
        else None
    )
    for month in months:
        with warehouse.draft() as draft:
            upserted = _apply_batch(book, draft, month, lookback_days, existing_ids)
        if audit:
            existing_ids = existing_ids.union(upserted.select("payment_id"))


def incremental_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert only payments dated after the high-water mark; late-arriving and same-day payments are skipped."""
    warehouse = Warehouse.open(spark, target, "incremental_payments")
    load_new_payments(Book.at(spark, source), warehouse)
    return warehouse.read(PAYMENTS.table)


def incremental_payments_lookback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    lookback_days: int = 90,
) -> DataFrame:
    """Upsert payments with a lookback window for late arrivals, and return the outcome of every delivery."""
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "incremental_payments_lookback")
    load_new_payments(book, warehouse, lookback_days, audit=True)
    version = warehouse.version()
    if OUTCOMES_TABLE in version.tables:
        return version.read(OUTCOMES_TABLE)
    empty_df = _with_threshold(
        book.source(PAYMENTS.name).filter("false"), None, lookback_days
    )
    return _classify_deliveries(empty_df, empty_df.select("payment_id"))
