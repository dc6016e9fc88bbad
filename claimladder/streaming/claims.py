"""Streaming aggregations for claim reserves, claim status and handler workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.functions.keys import all_not_null
from claimladder.operators.lifecycle import lifecycle_step, status_events
from claimladder.sources.warehouse import Warehouse
from claimladder.streaming.runner import (
    deduplicate_stream,
    upsert_stream,
    read_stream,
    create_streaming_session,
)


def latest_reserves(deliveries: DataFrame) -> DataFrame:
    """Return the last delivered version of each claim's latest snapshot. Restated older snapshots never replace it."""
    sort_key = F.struct(
        "valuation_date",
        "batch_month",
        "delivery_id",
        "case_reserve_amount",
        "expense_reserve_amount",
    )
    output_columns = (
        "valuation_date",
        "case_reserve_amount",
        "expense_reserve_amount",
        "delivery_id",
    )
    return (
        deliveries.filter(all_not_null("claim_id", "valuation_date"))
        .groupBy("claim_id")
        .agg(F.max(sort_key).alias("latest"), F.count("*").alias("n_deliveries"))
        .select(
            "claim_id", *(f"latest.{name}" for name in output_columns), "n_deliveries"
        )
    )


def claim_status(transactions: DataFrame) -> DataFrame:
    """Return each claim's latest event and its event and reopening counts, deduplicated by transaction ID."""
    sort_key = F.struct(
        "event_timestamp",
        lifecycle_step(),
        "transaction_id",
        "event_type",
        "handler_id",
    )
    return (
        deduplicate_stream(
            status_events(transactions).drop("auto_or_manual", "comment"),
            ["transaction_id"],
        )
        .groupBy("claim_id")
        .agg(
            F.max(sort_key).alias("latest"),
            F.count("*").alias("n_events"),
            F.expr("count_if(event_type = 'reopened') AS n_reopened"),
        )
        .selectExpr(
            "claim_id",
            "latest.event_type AS status",
            "latest.event_timestamp AS status_at",
            "latest.handler_id",
            "n_events",
            "n_reopened",
        )
    )


def handler_workload(transactions: DataFrame) -> DataFrame:
    """Count deduplicated events per handler and week. Weeks start on Monday and use the recorded wall-clock time."""
    day = F.col("event_timestamp").cast("date")
    week_start = F.date_sub(day, F.weekday(day)).alias("week_start")
    timestamped_events = transactions.filter(all_not_null("event_timestamp")).drop(
        "claim_id", "comment"
    )
    return (
        deduplicate_stream(timestamped_events, ["transaction_id"])
        .groupBy(week_start, "handler_id")
        .agg(
            F.count("*").alias("n_events"),
            F.expr("count_if(event_type = 'closed') AS n_closed"),
            F.expr("count_if(event_type = 'reopened') AS n_reopened"),
            F.expr("count_if(auto_or_manual = 'auto rule') AS n_automatic"),
        )
    )


def stream_latest_reserves(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each claim's current reserve, handling late-arriving and restated snapshots."""
    warehouse = Warehouse.open(spark, target, "stream_latest_reserves")
    deliveries = read_stream(
        create_streaming_session(spark), source, "reserve_feed", warehouse
    )
    return upsert_stream(
        latest_reserves(deliveries), warehouse, "latest_reserves", "claim_id"
    )


def stream_claim_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each claim's current status from lifecycle events that may arrive out of order."""
    warehouse = Warehouse.open(spark, target, "stream_claim_status")
    events = read_stream(
        create_streaming_session(spark), source, "raw_transactions", warehouse
    )
    return upsert_stream(claim_status(events), warehouse, "claim_status", "claim_id")


def stream_handler_workload(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain weekly event counts per handler."""
    warehouse = Warehouse.open(spark, target, "stream_handler_workload")
    counts = handler_workload(
        read_stream(
            create_streaming_session(spark), source, "raw_transactions", warehouse
        )
    )
    # Upsert keys must be non-null but handler_id is nullable, so use a struct key, which is never null.
    keyed_counts = counts.withColumn(
        "handler_week", F.struct("week_start", "handler_id")
    )
    return upsert_stream(
        keyed_counts, warehouse, "handler_workload", "handler_week"
    ).drop("handler_week")
