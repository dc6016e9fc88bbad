"""Incrementally check uniqueness and referential integrity on the month-end feeds, and track violation history.

Only the initial tables are checked in full. After that, a batch can only affect the keys it touches:

- An upsert leaves one row per key, so it can resolve a duplicate payment id or snapshot date but never introduce one.
- Snapshot counts per claim and month are kept in an index, from which a batch reads only its own months.
- Orphans are stored by their own key, so replacing one identifies the missing parent whose count must be decremented.
- Parents are never deleted, so an incoming claim resolves all orphan violations for its id.

Stored payments and snapshots are therefore never rescanned, and only the ids are read from parent tables.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.dates import date_literal, month_start
from claimladder.functions.keys import all_not_null
from claimladder.jobs.feeds import (
    CLAIMS,
    FEEDS,
    PAYMENTS,
    RESERVES,
    Feed,
    initialize_tables,
    merge_month,
    list_pending_months,
)
from claimladder.jobs.key_index import KeyIndex
from claimladder.operators import checks
from claimladder.operators.joins import (
    broadcasts_within,
    lookup_join,
    bloom_prefilter,
    union_by_name,
)
from claimladder.operators.upserts import latest_per_key
from claimladder.session import run_concurrently
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Draft, Version, Warehouse

# Obsolete entries in the first two tables are soft-deleted by setting `n_rows` to 0.
OPEN = "open_violations"
ORPHANS = "orphan_records"
RESOLVED = "resolved_violations"
POLICY_NUMBERS = "policy_numbers"
SNAPSHOTS_PER_MONTH = KeyIndex(
    "snapshots_per_month", ("claim_id", "month"), "month", replaced_by="valuation_date"
)

# A month's keys are used in about twenty joins. Each broadcast collects them on the driver again, at several times
# their file size, so they are shuffled unless there are very few.
BATCH_BROADCAST_BYTES = 512 << 10

# Each feed's relationship check name, foreign key column and parent table.
_FOREIGN_KEYS = {
    CLAIMS: ("orphan_claim", "policy_number", POLICY_NUMBERS),
    PAYMENTS: ("orphan_payment", "claim_id", CLAIMS.table),
    RESERVES: ("orphan_snapshot", "claim_id", CLAIMS.table),
}
_CHECKED_MARK = "violations_checked_folders"
_VIOLATIONS_SCHEMA = "check_name string, key_id string, key_date date, opened_month date, resolved_month date, n_rows long"


def _violation_key(
    check: str, key_id: str, key_date: str | None = None, name: str = "violation"
) -> Column:
    """Build a check's key as a single struct, which makes comparisons null-safe."""
    date_expr = key_date or "date(NULL)"
    return F.expr(
        f"struct('{check}' AS check_name, {key_id} AS key_id, {date_expr} AS key_date)"
    ).alias(name)


def _record_key(feed: Feed) -> Column:
    return _violation_key(_FOREIGN_KEYS[feed][0], *feed.keys, name="record")


def _with_month(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("month", month_start("valuation_date"))


def _get_latest_folders(version: Version) -> list[str]:
    """Return the latest folder of each merged table, which changes whenever the table is modified."""
    return [
        version.folders(feed.table)[-1].removeprefix(version.root) for feed in FEEDS
    ]


def _find_all_orphans(draft: Draft, feed: Feed) -> DataFrame:
    check, foreign_key, parent_table = _FOREIGN_KEYS[feed]
    df = draft.read(feed.table).select(_record_key(feed), foreign_key)
    missing_keys = materialized(
        checks.check_relationship(df, foreign_key, draft.read(parent_table))
    )
    orphans = lookup_join(
        bloom_prefilter(df, missing_keys, foreign_key),
        missing_keys,
        [foreign_key],
        ["record"],
        "left_semi",
        "n_rows",
    )
    return orphans.groupBy("record", _violation_key(check, foreign_key)).agg(
        F.count("*").alias("n_rows")
    )


def _run_full_check(book: Book, draft: Draft) -> None:
    draft.replace(
        POLICY_NUMBERS, book.policies.select("policy_number"), ["policy_number"]
    )
    build_index = partial(
        SNAPSHOTS_PER_MONTH.build, draft, _with_month(draft.read(RESERVES.table))
    )
    find_orphans = [partial(_find_all_orphans, draft, feed) for feed in FEEDS]
    monthly_counts, *orphans = run_concurrently(
        draft.spark, [build_index, *find_orphans]
    )
    orphans = draft.replace(ORPHANS, materialized(union_by_name(orphans)), ["record"])
    duplicate_payments = checks.check_unique_combination(
        draft.read(PAYMENTS.table), PAYMENTS.keys
    )
    daily_counts = monthly_counts.filter("n_rows > 1").selectExpr(
        "key.claim_id", "inline(parts)"
    )
    violations = [
        duplicate_payments.select(_violation_key("payment", "payment_id"), "n_rows"),
        daily_counts.filter("n_rows > 1").select(
            _violation_key("claim_date", "claim_id", "part"), "n_rows"
        ),
        monthly_counts.filter("n_rows > 1").select(
            _violation_key("claim_month", "key.claim_id", "key.month"), "n_rows"
        ),
        orphans.groupBy("violation").agg(*sum_columns("n_rows")),
    ]
    draft.replace(
        OPEN,
        materialized(
            union_by_name(violations).selectExpr("*", "date(NULL) AS opened_month")
        ),
        ["violation"],
    )
    draft.create(RESOLVED, _VIOLATIONS_SCHEMA)


def _find_batch_orphans(draft: Draft, feed: Feed, batch: DataFrame) -> DataFrame:
    check, foreign_key, parent_table = _FOREIGN_KEYS[feed]
    df = batch.filter(all_not_null(foreign_key)).select(_record_key(feed), foreign_key)
    parent_keys = draft.read(parent_table, keys=df.select(foreign_key)).select(
        foreign_key
    )
    orphans = lookup_join(df, parent_keys, [foreign_key], ["record"], "left_anti")
    return orphans.select(
        "record", _violation_key(check, foreign_key), F.expr("1L AS n_rows")
    )


def _update_orphans(draft: Draft, batches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Update the orphan table. Returns the added orphans, and the removed ones with negative `n_rows`."""
    record_keys = union_by_name(
        batch.select(_record_key(feed)) for feed, batch in batches.items()
    )
    retractions = draft.read(ORPHANS, keys=record_keys).withColumn(
        "n_rows", -F.col("n_rows")
    )
    changes = materialized(
        union_by_name(
            [
                retractions,
                *(_find_batch_orphans(draft, *batch) for batch in batches.items()),
            ]
        )
    )
    latest = latest_per_key(changes, ["record"], "n_rows")
    draft.upsert(
        ORPHANS, latest.withColumn("n_rows", F.greatest("n_rows", F.lit(0))), ["record"]
    )
    return changes


def _find_affected_keys(draft: Draft, batches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each key a month may affect, with its failing row count as a `total` if known, or else as a `change`."""
    update_index = partial(
        SNAPSHOTS_PER_MONTH.add_batch, draft, _with_month(batches[RESERVES])
    )
    monthly_counts, orphan_changes = run_concurrently(
        draft.spark, [update_index, partial(_update_orphans, draft, batches)]
    )
    resolved_by = {
        "payment": PAYMENTS,
        "claim_date": RESERVES,
        "orphan_payment": CLAIMS,
        "orphan_snapshot": CLAIMS,
    }
    findings = [
        *(
            batches[feed].select(
                _violation_key(check, *feed.keys), F.expr("0L AS total")
            )
            for check, feed in resolved_by.items()
        ),
        monthly_counts.select(
            _violation_key("claim_month", "claim_id", "month"),
            F.expr("IF(n_rows > 1, n_rows, 0) AS total"),
        ),
        orphan_changes.selectExpr("violation", "n_rows AS change"),
    ]
    return materialized(
        union_by_name(findings)
        .groupBy("violation")
        .agg(F.max("total").alias("total"), *sum_columns("change"))
    )


def _check_batches(
    draft: Draft, batches: Mapping[Feed, DataFrame], month: date
) -> None:
    affected_keys = _find_affected_keys(draft, batches)
    previously_open = draft.read(OPEN, keys=affected_keys.select("violation")).filter(
        "n_rows > 0"
    )
    # Clamp at zero: an orphan stays listed after its claim arrives, so replacing it decrements a resolved violation.
    n_after = F.coalesce(
        "total", F.greatest(coalesce_zero("n_rows") + F.col("change"), F.lit(0))
    )
    compared = affected_keys.join(previously_open, "violation", "left").withColumn(
        "n_after", n_after
    )
    changed = materialized(compared.filter("n_after != nvl(n_rows, 0)"))
    opened_month = F.when(F.isnull("n_rows"), date_literal(month)).otherwise(
        F.col("opened_month")
    )
    updates = changed.select(
        "violation",
        F.col("n_after").alias("n_rows"),
        opened_month.alias("opened_month"),
    )
    resolved = _format_violations(changed.filter("n_after = 0"), date_literal(month))
    writes = [
        partial(draft.upsert, OPEN, updates, ["violation"]),
        partial(draft.append, RESOLVED, resolved),
    ]
    run_concurrently(draft.spark, writes)


def _format_violations(violations: DataFrame, resolved_month: Column) -> DataFrame:
    return violations.select(
        "violation.*", "opened_month", resolved_month.alias("resolved_month"), "n_rows"
    )


def violation_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the pending batches and return every duplicate key and missing parent with the months in which it failed.

    Each row is one continuous period of failure. `opened_month` is null if the violation was in the initial tables,
    and `resolved_month` is null while it is still open. `n_rows` is the key's row count when it last failed. Violations
    do not block merges. A month's merges and check results are committed atomically, so an interrupted run resumes at
    the first unchecked batch.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "violation_history")
    initialize_tables(book, warehouse, FEEDS)
    if _CHECKED_MARK not in warehouse.version().marks:
        with warehouse.draft() as draft:
            _run_full_check(book, draft)
            draft.marks[_CHECKED_MARK] = _get_latest_folders(draft)
    version = warehouse.version()
    if version.marks[_CHECKED_MARK] != _get_latest_folders(version):
        raise ValueError(
            f"Another job has changed the tables in {version.root} since they were last checked."
        )
    for month in list_pending_months(book, version, FEEDS):
        with broadcasts_within(
            spark, BATCH_BROADCAST_BYTES
        ), warehouse.draft() as draft:
            _check_batches(draft, merge_month(book, draft, FEEDS, month), month)
            draft.marks[_CHECKED_MARK] = _get_latest_folders(draft)
    version = warehouse.version()
    return _format_violations(
        version.read(OPEN).filter("n_rows > 0"), F.expr("date(NULL)")
    ).union(version.read(RESOLVED))
