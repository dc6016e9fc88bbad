"""Compute the loss ledger delta of each pending batch in a single pass over the history.

A batch inserts some rows and retracts others, so claims and movements both become signed rows that take
effect from a `batch_month`. Posting is linear in both inputs: a signed movement joined to a signed version
of its claim has the product of their signs and takes effect from the later of their batches. This rule reverses
replaced payments, restates the full history of a corrected claim and includes orphan records once their claim
arrives. A claim has at most two signed versions per batch, so the join fan-out is small.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.dates import in_months
from claimladder.functions.keys import all_not_null
from claimladder.jobs.feeds import CLAIMS, PAYMENTS, RESERVES, Feed
from claimladder.operators import ledger
from claimladder.operators.joins import preaggregated_join, union_by_name
from claimladder.operators.upserts import signed_changes
from claimladder.session import run_concurrently
from claimladder.sources.scratch import checkpointed, materialized

# The causes an entry can be attributed to. Within a batch, corrections apply first, then movements, then new claims.
CORRECTED = "corrected"
MOVED = "moved"
NEW = "new"

_CHANGE_COLUMNS = ("batch_month", "sign")


def _as_baseline(rows: DataFrame) -> DataFrame:
    """Mark rows as effective before the first pending batch."""
    return rows.selectExpr("*", "date(NULL) AS batch_month", "1 AS sign")


def ledger_by_batch(
    book: Book,
    batches: Sequence[date],
    reserve_months: Sequence[date] = (),
    with_start: bool = False,
    by_cause: bool = False,
) -> DataFrame:
    """Return the cohort totals that merging each batch adds to the book's ledger, per `batch_month`.

    `with_start` includes the baseline ledger under a null `batch_month`. `by_cause` splits the totals by `cause`.
    """
    tables = {feed: book.source(feed.raw_table) for feed in (CLAIMS, PAYMENTS)}
    movement_builders: dict[Feed, Callable[[DataFrame], DataFrame]] = {
        PAYMENTS: partial(
            ledger.paid_movements, calendar=book.calendar, keep=_CHANGE_COLUMNS
        )
    }
    if reserve_months:
        tables[RESERVES] = materialized(book.reserves_in(reserve_months))
        movement_builders[RESERVES] = partial(
            ledger.reserve_movements, months=reserve_months, keep=_CHANGE_COLUMNS
        )

    def compute_changes(feed: Feed) -> DataFrame:
        updates = book.source(feed.name).filter(
            in_months("batch_month", batches) & all_not_null(*feed.keys)
        )
        existing = (
            tables[feed]
            if feed is RESERVES
            else book.holding(feed.raw_table, updates.select(*feed.keys))
        )
        return materialized(signed_changes(existing, updates, feed.keys))

    spark = tables[CLAIMS].sparkSession
    changes = dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(compute_changes, feed) for feed in tables]
            ),
        )
    )
    history = union_by_name(
        build(_as_baseline(tables[feed])) for feed, build in movement_builders.items()
    )
    if not with_start:
        changed_claim_ids = changes[CLAIMS].select("claim_id").distinct()
        history = preaggregated_join(
            history, changed_claim_ids, "claim_id", ledger.AMOUNTS, "left_semi"
        )
    movements = union_by_name(
        [history, *(build(changes[feed]) for feed, build in movement_builders.items())]
    )
    # A new claim has no previous version to retract, so its net sign is positive.
    is_new = F.sum("sign").over(Window.partitionBy("claim_id", "batch_month")) > 0
    entries = _build_signed_entries(
        union_by_name(
            [_as_baseline(tables[CLAIMS]), changes[CLAIMS].withColumn("is_new", is_new)]
        ),
        movements,
    )
    if not with_start:
        entries = entries.filter(all_not_null("batch_month"))
    return checkpointed(
        ledger.cohort_totals(
            entries, ["batch_month", "cause"] if by_cause else ["batch_month"]
        )
    )


def _build_signed_entries(claims: DataFrame, movements: DataFrame) -> DataFrame:
    net_amounts = (
        F.sum(F.col(amount) * F.col("sign")).alias(amount) for amount in ledger.AMOUNTS
    )
    net_movements = movements.groupBy(
        "claim_id", "month", F.col("batch_month").alias("moved_in")
    ).agg(*net_amounts)
    extra_columns = (*_CHANGE_COLUMNS, "is_new")
    posted = net_movements.join(
        ledger.claims_with_accident_month(claims, extra_columns), "claim_id"
    ).filter("month >= accident_month")
    return union_by_name(
        [ledger.opening_entries(claims, extra_columns), posted]
    ).selectExpr(
        "greatest(batch_month, moved_in) AS batch_month",
        f"""CASE WHEN batch_month IS NULL OR moved_in > batch_month THEN '{MOVED}' WHEN is_new THEN '{NEW}'
                 WHEN moved_in = batch_month THEN '{MOVED}' ELSE '{CORRECTED}' END AS cause""",
        "accident_month",
        "month",
        *(f"sign * nvl({measure}, 0) AS {measure}" for measure in ledger.MEASURES),
    )
