"""Match a stream of approvals with a stream of payments.

A stream-stream join would pair every approval of a claim with every payment in its time window, which
grows quadratically for high-volume storm claims. Instead, payments are aggregated by claim and day, and a
sliding window over those days computes one total shared by all of a claim's approvals on the same day.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.dates import in_month_indexes, month_index
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents, to_cents
from claimladder.operators.joins import lookup_join, union_by_name
from claimladder.session import run_concurrently
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Draft, Warehouse
from claimladder.streaming.runner import (
    create_idempotent_writer,
    drain,
    read_stream,
    read_table_or_empty,
    create_streaming_session,
)

APPROVALS = "approvals"
DAILY_PAID = "daily_paid"
MATCHES = "approval_payments"
WINDOW_DAYS = 30

# Maximum number of month boundaries that a window can cross.
_WINDOW_MONTHS = WINDOW_DAYS // 28 + 1

_CLAIM_DAY_KEYS = ["claim_id", "day"]
_APPROVAL_COLUMNS = ["transaction_id", "claim_id", "approved_at"]


def extract_approvals(transactions: DataFrame) -> DataFrame:
    approved = transactions.filter(
        all_not_null("claim_id", "event_timestamp")
        & (F.col("event_type") == "approved")
    )
    approvals = approved.withColumnRenamed("event_timestamp", "approved_at")
    return approvals.selectExpr(*_APPROVAL_COLUMNS, "date(approved_at) AS day")


def select_outgoing_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(
        all_not_null("claim_id", "payment_date") & (F.col("payment_amount") > 0)
    ).select(
        "claim_id",
        F.col("payment_date").alias("day"),
        F.lit(1).alias("n_payments"),
        to_cents("payment_amount").alias("cents"),
    )


def match_approvals(
    approvals: DataFrame, paid: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Join deduplicated approvals to their claim's payment totals from the approval day through `window_days` later."""
    forward_window = (
        Window.partitionBy("claim_id")
        .orderBy("day_number")
        .rangeBetween(0, window_days)
    )
    totals = (
        union_by_name(
            [
                approvals.select(*_CLAIM_DAY_KEYS, F.lit(True).alias("has_approval")),
                paid,
            ]
        )
        .groupBy(*_CLAIM_DAY_KEYS)
        .agg(
            F.max("has_approval").alias("has_approval"),
            *sum_columns("n_payments", "cents"),
        )
        .withColumn("day_number", F.unix_date("day"))
        .select(
            *_CLAIM_DAY_KEYS,
            "has_approval",
            coalesce_zero(F.sum("n_payments").over(forward_window)).alias("n_payments"),
            from_cents(coalesce_zero(F.sum("cents").over(forward_window))).alias(
                "paid_amount"
            ),
            F.min(F.when(all_not_null("cents"), F.col("day")))
            .over(forward_window)
            .alias("first_payment_date"),
        )
        .filter("has_approval")
    )
    matched = lookup_join(
        approvals, totals, _CLAIM_DAY_KEYS, spread_by=["transaction_id"], how="inner"
    )
    return matched.select(
        *_APPROVAL_COLUMNS, "n_payments", "paid_amount", "first_payment_date"
    )


def _append_to_logs(draft: Draft, batch: DataFrame) -> DataFrame:
    """Append a batch to both log tables, sorted by day for data skipping, and return its (claim_id, day) keys."""
    logs = {
        APPROVALS: batch.filter(all_not_null("approved_at"))
        .select(*_APPROVAL_COLUMNS, "day")
        .distinct(),
        DAILY_PAID: batch.filter(all_not_null("cents"))
        .groupBy(*_CLAIM_DAY_KEYS)
        .agg(*sum_columns("n_payments", "cents")),
    }
    append_tasks = [
        partial(draft.append, table_name, df.sortWithinPartitions("day"))
        for table_name, df in logs.items()
    ]
    return union_by_name(
        appended.select(*_CLAIM_DAY_KEYS)
        for appended in run_concurrently(draft.spark, append_tasks)
    )


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    """Append the batch to the logs, then upsert matches for approvals that are new or may be affected by a new payment.

    Log reads are pruned to the months around the batch and filtered to the batch's claims.
    """
    batch_keys = _append_to_logs(draft, batch)
    batch_months = [
        row[0] for row in batch_keys.select(month_index("day")).distinct().collect()
    ]
    since = F.date_sub(F.min("day"), WINDOW_DAYS)
    until = F.max("day")
    date_ranges = materialized(
        batch_keys.groupBy("claim_id").agg(since.alias("since"), until.alias("until"))
    )

    def read_log_in_range(
        table_name: str, months_after: int, days_after: int
    ) -> DataFrame:
        scan_months = [
            month + offset
            for month in batch_months
            for offset in range(-_WINDOW_MONTHS, months_after + 1)
        ]
        df = draft.read(table_name).filter(in_month_indexes("day", scan_months))
        joined = lookup_join(
            df, date_ranges, ["claim_id"], spread_by=df.columns, how="inner"
        )
        return joined.filter(
            f"day BETWEEN since AND date_add(until, {days_after})"
        ).drop("since", "until")

    affected_approvals = materialized(
        read_log_in_range(APPROVALS, months_after=0, days_after=0).distinct()
    )
    daily_payments = read_log_in_range(
        DAILY_PAID, months_after=_WINDOW_MONTHS, days_after=WINDOW_DAYS
    )
    draft.upsert(
        MATCHES, match_approvals(affected_approvals, daily_payments), ["transaction_id"]
    )


def stream_approval_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain one row per approval with the total paid on its claim within 30 days, regardless of arrival order."""
    warehouse = Warehouse.open(spark, target, "stream_approval_payments")
    session = create_streaming_session(spark)
    approvals = extract_approvals(
        read_stream(session, source, "raw_transactions", warehouse)
    )
    payments = select_outgoing_payments(
        read_stream(session, source, "raw_payments", warehouse)
    )
    drain(
        create_idempotent_writer(
            union_by_name([approvals, payments]), warehouse, MATCHES, _process_batch
        )
    )
    empty_matches = match_approvals(
        *(spark.createDataFrame([], df.schema) for df in (approvals, payments))
    )
    return read_table_or_empty(warehouse, MATCHES, empty_matches)
