"""Streaming payment enrichment and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.keys import any_null
from claimladder.functions.money import from_cents, to_cents
from claimladder.operators.enrich import enrich_payments
from claimladder.operators.grading import ERROR, PASS, WARN
from claimladder.operators.joins import lookup_join, prune_lookup, union_by_name
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Draft, Warehouse
from claimladder.streaming.runner import (
    create_idempotent_writer,
    drain,
    deduplicate_stream,
    read_stream,
    read_table_or_empty,
    create_streaming_session,
)

ENRICHED_TABLE = "enriched_payments"
ACCEPTED = "checked_payments"
QUARANTINED = "quarantined_payments"
COUNTS = "payment_check_counts"


def stream_enrich_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append inflation-adjusted payments, dropping duplicates regardless of how late they arrive."""
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "stream_enrich_payments")
    payments = read_stream(
        create_streaming_session(spark), source, "raw_payments", warehouse
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        # Materialize first: the join may evaluate its input twice, but a batch must update the state store only once.
        new_payments = materialized(batch, spark)
        draft.append(
            ENRICHED_TABLE,
            enrich_payments(
                new_payments,
                prune_lookup(book.claims, new_payments, "claim_id"),
                book.calendar,
            ),
        )

    drain(
        create_idempotent_writer(
            deduplicate_stream(payments), warehouse, ENRICHED_TABLE, process_batch
        )
    )
    empty_payments = spark.createDataFrame([], payments.schema)
    return read_table_or_empty(
        warehouse,
        ENRICHED_TABLE,
        enrich_payments(empty_payments, book.claims, book.calendar),
    )


def validate_payments(deliveries: DataFrame, claims: DataFrame) -> DataFrame:
    """Add `verdict` and `severity` columns. Negative amounts are only warnings because they may be recoveries."""
    known_claims = prune_lookup(
        claims.selectExpr("claim_id", "true AS is_known"), deliveries, "claim_id"
    )
    verdict = (
        F.when(any_null(["claim_id", "payment_date", "payment_amount"]), "null_value")
        .when(F.isnull("is_known"), "unknown_claim")
        .when(F.col("payment_amount") < 0, "negative_amount")
        .otherwise("ok")
    )
    severity = (
        F.when(verdict == "ok", PASS)
        .when(verdict == "negative_amount", WARN)
        .otherwise(ERROR)
    )
    joined = lookup_join(
        deliveries, known_claims, ["claim_id"], spread_by=["delivery_id"]
    )
    return joined.select(
        *deliveries.columns, verdict.alias("verdict"), severity.alias("severity")
    )


def _aggregate_check_totals(validated: DataFrame, *earlier: DataFrame) -> DataFrame:
    group_keys = ("batch_month", "verdict", "severity")
    increments = validated.select(
        *group_keys,
        F.lit(1).alias("n_rows"),
        coalesce_zero(to_cents("payment_amount")).alias("total_cents")
    )
    return (
        union_by_name([increments, *earlier])
        .groupBy(*group_keys)
        .agg(*sum_columns("n_rows", "total_cents"))
    )


def stream_payment_checks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Route each incoming payment to the accepted or quarantine table, and maintain monthly counts."""
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "stream_payment_checks")
    deliveries = read_stream(
        create_streaming_session(spark), source, "payment_feed", warehouse
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        validated = validate_payments(batch, book.claims)
        destination = F.when(F.col("severity") == ERROR, QUARANTINED).otherwise(
            ACCEPTED
        )
        routed = draft.route(
            validated,
            destination,
            {ACCEPTED: validated.columns, QUARANTINED: validated.columns},
            append=True,
        )
        previous_totals = [draft.read(COUNTS)] if COUNTS in draft.tables else []
        draft.replace(
            COUNTS,
            _aggregate_check_totals(union_by_name(routed.values()), *previous_totals),
        )

    drain(create_idempotent_writer(deliveries, warehouse, COUNTS, process_batch))
    empty_validated = validate_payments(
        spark.createDataFrame([], deliveries.schema), book.claims
    )
    counts = read_table_or_empty(
        warehouse, COUNTS, _aggregate_check_totals(empty_validated)
    )
    return counts.withColumn("total_amount", from_cents("total_cents")).drop(
        "total_cents"
    )
