"""Derive claim milestones, status history and the status at each payment from the claim event log.

Events are delivered at least once and may arrive out of order. Timestamp ties are broken by lifecycle
order: the event with the later lifecycle step is treated as the more recent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import sum_columns
from claimladder.functions.dates import month_index
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents, to_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import lookup_join, union_by_name
from claimladder.operators.ledger import claims_with_accident_month
from claimladder.operators.series import running_totals
from claimladder.sources.schemas import EVENT_TYPES

AUTOMATIC_HANDLER = "AUTO"
CLOSED_STEP = EVENT_TYPES.index("closed") + 1


def status_events(transactions: DataFrame) -> DataFrame:
    """Return the events that set a claim's status: those with a claim ID, a timestamp and a known event type."""
    return transactions.filter(
        all_not_null("claim_id", "event_timestamp")
        & F.col("event_type").isin(*EVENT_TYPES)
    )


def lifecycle_step() -> Column:
    """Return the 1-based position of the event type in the lifecycle."""
    return F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type"))


def latest_step() -> Column:
    """Return an aggregate expression for the lifecycle step of the latest of a group's `status_events`.

    Tracks the maximum timestamp per event type, which avoids the pre-shuffle sort that `max` over a struct needs.
    """
    latest_by_type = [
        f"named_struct('time', max(IF(event_type = '{event_type}', event_timestamp, NULL)), 'step', {step})"
        for step, event_type in enumerate(EVENT_TYPES, start=1)
    ]
    return F.expr(f"greatest({', '.join(latest_by_type)}).step")


def closed_claims(transactions: DataFrame) -> DataFrame:
    """Return the IDs of claims whose latest event is `closed`."""
    latest_steps = (
        status_events(transactions).groupBy("claim_id").agg(latest_step().alias("step"))
    )
    return latest_steps.filter(F.col("step") == CLOSED_STEP).select("claim_id")


def claim_lifecycle(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per claim with milestones, reopen and handler counts, and days from receipt to first closure."""

    def timestamp_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_timestamp"))

    milestones = (
        transactions.filter(all_not_null("claim_id", "event_timestamp"))
        .select(
            "transaction_id", "claim_id", "event_type", "event_timestamp", "handler_id"
        )
        .distinct()
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("n_events"),
            *(
                F.min(timestamp_for(step)).alias(f"{step}_at")
                for step in ("received", "opened", "approved", "closed")
            ),
            F.max(timestamp_for("closed")).alias("last_closed_at"),
            F.count(timestamp_for("reopened")).alias("n_reopened"),
            F.count_distinct(F.nullif("handler_id", F.lit(AUTOMATIC_HANDLER))).alias(
                "n_handlers"
            ),
        )
    )
    return (
        claims.select("claim_id")
        .join(milestones, "claim_id", "left")
        .fillna(0, ["n_events", "n_reopened", "n_handlers"])
        .withColumn("days_to_close", F.datediff("closed_at", "received_at"))
    )


def open_claim_inventory(
    claims: DataFrame, transactions: DataFrame, calendar: Calendar, cutoff: date
) -> DataFrame:
    """Count open, closed and unseen (no events yet) claims at each month end, by accident year.

    Counts are running totals of status transitions, so a claim needs no rows for months without events.
    """
    accidents = claims_with_accident_month(claims)
    transitions = (
        status_events(transactions)
        .groupBy("claim_id", month_index("event_timestamp").alias("event_month"))
        .agg((latest_step() == CLOSED_STEP).cast("int").alias("is_closed"))
        .withColumn(
            "was_closed",
            F.lag("is_closed").over(
                Window.partitionBy("claim_id").orderBy("event_month")
            ),
        )
        .selectExpr(
            "*",
            "int(was_closed IS NULL) AS seen",
            "is_closed - nvl(was_closed, 0) AS closed",
        )
        .join(accidents, "claim_id")
    )
    delta_to_total = {"happened": "n_claims", "seen": "n_seen", "closed": "n_closed"}
    deltas = (
        union_by_name([accidents.withColumn("happened", F.lit(1)), transitions])
        .groupBy(
            F.year("accident_month").alias("accident_year"),
            F.greatest("event_month", month_index("accident_month")).alias(
                "month_index"
            ),
        )
        .agg(*sum_columns(*delta_to_total))
        .fillna(0, list(delta_to_total))
    )
    totals = running_totals(
        deltas,
        ["accident_year"],
        "month_index",
        calendar.last_index(cutoff),
        delta_to_total,
    )
    return totals.join(calendar.by_index("valuation_month"), "month_index").selectExpr(
        "accident_year",
        "valuation_month",
        "n_seen - n_closed AS n_open",
        "n_closed",
        "n_claims - n_seen AS n_unseen",
    )


def payment_claim_status(
    payments: DataFrame, transactions: DataFrame, reserves: DataFrame
) -> DataFrame:
    """Enrich each payment with its claim's end-of-day status and latest case reserve before the payment date.

    The as-of join is pre-aggregated to one row per claim and day, so window partitions are bounded by the number
    of days rather than input rows. A reserve takes effect on the day after its valuation date.
    """
    join_keys = ["claim_id", "payment_date"]
    statuses = (
        status_events(transactions)
        .groupBy(
            "claim_id", F.col("event_timestamp").cast("date").alias("payment_date")
        )
        .agg(latest_step().alias("step"))
    )
    balances = reserves.filter(
        all_not_null("claim_id", "valuation_date", "case_reserve_amount")
    ).select(
        "claim_id",
        F.date_add("valuation_date", 1).alias("payment_date"),
        to_cents("case_reserve_amount").alias("cents"),
    )
    payment_dates = payments.filter(all_not_null(*join_keys)).select(
        *join_keys, F.lit(True).alias("is_payday")
    )
    window = (
        Window.partitionBy("claim_id")
        .orderBy("payment_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_states = (
        union_by_name([statuses, balances, payment_dates])
        .groupBy(*join_keys)
        .agg(
            F.max("step").alias("step"),
            F.max("is_payday").alias("is_payday"),
            *sum_columns("cents"),
        )
        .select(
            *join_keys,
            "is_payday",
            F.elt(
                F.last("step", ignorenulls=True).over(window), *map(F.lit, EVENT_TYPES)
            ).alias("claim_status"),
            F.max(F.when(all_not_null("cents"), F.date_sub("payment_date", 1)))
            .over(window)
            .alias("reserve_date"),
            from_cents(F.last("cents", ignorenulls=True).over(window)).alias(
                "case_reserve"
            ),
        )
        .filter("is_payday")
    )
    joined = lookup_join(
        payments, daily_states.drop("is_payday"), join_keys, spread_by=["payment_id"]
    )
    return joined.select(
        *payments.columns, "claim_status", "reserve_date", "case_reserve"
    )
