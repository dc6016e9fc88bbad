"""Incrementally update the incurred triangle from streams of payments and reserve snapshots."""

from pyspark.sql import DataFrame, SparkSession

from claimladder.book import Book
from claimladder.operators import ledger
from claimladder.operators.joins import prune_lookup, union_by_name
from claimladder.operators.triangles import incurred_triangle
from claimladder.sources.warehouse import Draft, Warehouse
from claimladder.streaming.runner import (
    create_idempotent_writer,
    drain,
    read_stream,
    create_streaming_session,
)

LEDGER = "incurred_ledger"
TRIANGLE = "incurred_triangle"


def stream_incurred_triangle(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge each micro-batch into a stored ledger of monthly totals, and rebuild the triangle from it.

    The ledger is the only state, and its size depends only on the time span. Claims and calendar are
    assumed to be static; use `month_end_close` to handle claim corrections.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "stream_incurred_triangle")
    session = create_streaming_session(spark)
    payments = read_stream(session, source, "raw_payments", warehouse)
    reserves = read_stream(session, source, "raw_reserve_snapshot", warehouse)

    def rebuild_tables(draft: Draft, entries: DataFrame) -> None:
        cohorts = draft.replace(LEDGER, ledger.cohort_totals(entries))
        draft.replace(TRIANGLE, incurred_triangle(cohorts.coalesce(1), book.calendar))

    def process_batch(draft: Draft, movements: DataFrame) -> None:
        new_entries = ledger.posted_entries(
            prune_lookup(book.claims, movements, "claim_id"), movements
        )
        rebuild_tables(draft, union_by_name([draft.read(LEDGER), new_entries]))

    if LEDGER not in warehouse.version().tables:
        with warehouse.draft() as initial_draft:
            rebuild_tables(initial_draft, ledger.opening_entries(book.claims))
    drain(
        create_idempotent_writer(
            ledger.build_movements(payments, reserves, book.calendar),
            warehouse,
            LEDGER,
            process_batch,
        )
    )
    return warehouse.read(TRIANGLE)
