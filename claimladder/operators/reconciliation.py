"""Reconciliation checks that explain differences between source records and reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions import coalesce_zero, sum_columns
from claimladder.functions.dates import date_literal, month_start
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import from_cents, to_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.enrich import index_payments
from claimladder.operators.exposure import earn_exposure
from claimladder.operators.joins import preaggregated_join, lookup_join, union_by_name
from claimladder.sources.scratch import materialized

MAX_CHANCE_MATCHES = 0.01


def payment_reconciliation(
    payments: DataFrame, claims: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate all payments by year and disposition: either `counted` in the triangles or an exclusion reason."""
    indexed = index_payments(payments, calendar).select(
        "claim_id",
        "payment_month",
        F.col("payment_amount").isNotNull().alias("has_amount"),
        F.col("inflation_factor").isNotNull().alias("in_calendar"),
        F.lit(1).alias("n_payments"),
        to_cents("payment_amount").alias("raw_cents"),
        "inflated_cents",
    )
    accidents = claims.select(
        "claim_id",
        month_start("accident_date").alias("accident_month"),
        F.expr("true AS known"),
    )
    disposition = F.expr("""CASE WHEN NOT has_amount THEN 'no_amount'
                WHEN payment_month IS NULL THEN 'no_date'
                WHEN known IS NULL THEN 'unknown_claim'
                WHEN accident_month IS NULL THEN 'no_accident_date'
                WHEN NOT in_calendar THEN 'outside_calendar'
                WHEN payment_month < accident_month THEN 'before_accident'
                ELSE 'counted' END AS disposition""")
    return (
        preaggregated_join(
            indexed,
            accidents,
            "claim_id",
            ["n_payments", "raw_cents", "inflated_cents"],
            "left",
        )
        .groupBy(F.year("payment_month").alias("payment_year"), disposition)
        .agg(
            *sum_columns("n_payments"),
            from_cents(coalesce_zero(F.sum("raw_cents"))).alias("raw_amount"),
            from_cents(coalesce_zero(F.sum("inflated_cents"))).alias("inflated_amount"),
        )
    )


def exposure_reconciliation(
    policies: DataFrame,
    exposure: DataFrame,
    calendar: Calendar,
    cutoff: date,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return policy-months through the cutoff month whose booked premium differs from what the policy terms imply.

    Both sides are unioned and aggregated, which emulates a full outer join with a single shuffle.
    """
    keys = ("policy_number", "date_month")
    expected = earn_exposure(policies, calendar, cutoff=cutoff).selectExpr(
        *keys, "earned_premium AS expected_premium", "false AS is_booked"
    )
    booked = (
        exposure.filter(
            all_not_null("policy_number")
            & (F.col("date_month") <= F.last_day(date_literal(cutoff)))
        )
        .withColumn("date_month", month_start("date_month"))
        .selectExpr(*keys, "earned_premium AS booked_premium", "true AS is_booked")
    )
    difference = F.abs(F.col("booked_premium") - F.col("expected_premium"))
    finding = (
        F.when(F.col("n_booked") == 0, "not_booked")
        .when(F.col("only_booked"), "not_expected")
        .when(F.col("n_booked") > 1, "booked_repeatedly")
        .when(difference.isNull(), "no_premium")
        .when(difference > tolerance, "premium_differs")
    )
    return (
        union_by_name([expected, booked])
        .groupBy(*keys)
        .agg(
            F.count_if("is_booked").alias("n_booked"),
            F.bool_and("is_booked").alias("only_booked"),
            *sum_columns("booked_premium", "expected_premium"),
        )
        .select(
            *keys,
            finding.alias("finding"),
            "n_booked",
            "booked_premium",
            "expected_premium",
        )
        .filter(all_not_null("finding"))
    )


def find_duplicate_claims(
    claims: DataFrame, max_chance_matches: float = MAX_CHANCE_MATCHES
) -> DataFrame:
    """Find duplicate claims by matching on policy, accident date, reported date, loss type and claimant age.

    Fleet policies have enough claims to match by chance. `chance_matches` estimates a claim's false matches: the
    number of other claims on that policy and day, times the share of the policy's claims on other days with the same
    loss type, age and reporting delay. Matches are returned only if this is at most `max_chance_matches`.

    Each duplicate references the smallest claim ID in its group, so the output grows linearly rather than
    quadratically. Claims with a null in any of the five match keys never match.
    """
    match_keys = [
        "policy_number",
        "accident_date",
        "reported_date",
        "loss_type",
        "claimant_age",
    ]
    eligible = claims.filter(all_not_null(*match_keys)).withColumn(
        "delay", F.datediff("reported_date", "accident_date")
    )
    first_claim_id = F.min("claim_id").alias("first_claim_id")
    losses = materialized(
        eligible.groupBy(*match_keys, "delay").agg(
            first_claim_id, F.count("*").alias("n_claims")
        )
    )

    def count_claims(alias: str, *group_cols: str) -> DataFrame:
        return losses.groupBy("policy_number", *group_cols).agg(
            F.sum("n_claims").alias(alias)
        )

    profile_cols = ("loss_type", "claimant_age", "delay")
    duplicate_groups = materialized(
        lookup_join(
            losses.filter("n_claims > 1"),
            count_claims("n_policy"),
            ["policy_number"],
            ["first_claim_id"],
            "inner",
        )
        .join(
            count_claims("n_day", "accident_date"), ["policy_number", "accident_date"]
        )
        .join(count_claims("n_alike", *profile_cols), ["policy_number", *profile_cols])
        .withColumn(
            "chance_matches",
            F.expr(
                "(n_alike - n_claims) / greatest(n_policy - n_day, 1) * (n_day - 1)"
            ),
        )
        .filter(F.col("chance_matches") <= max_chance_matches)
    )
    matched = lookup_join(
        claims, duplicate_groups, match_keys, spread_by=["claim_id"], how="inner"
    )
    duplicates = matched.filter("claim_id != first_claim_id")
    return duplicates.select(
        "claim_id", "first_claim_id", "n_claims", *match_keys, "chance_matches"
    )


def find_uncovered_claims(
    claims: DataFrame, policies: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return claims with no policy in force on the accident date, along with the total paid on each.

    Coverage includes the inception and expiration dates. A policy without an expiration date runs for 12 months.
    """
    terms = policies.selectExpr(
        "policy_number", "inception_date", "expiration_date", "true AS is_known"
    )
    finding = F.expr("""CASE WHEN is_known IS NULL THEN 'unknown_policy'
                WHEN accident_date < inception_date THEN 'before_inception'
                WHEN accident_date > nvl(expiration_date, add_months(inception_date, 12)) THEN 'after_expiration'
           END AS finding""")
    paid_totals = payments.groupBy("claim_id").agg(
        from_cents(F.sum(to_cents("payment_amount"))).alias("paid_amount")
    )
    return (
        lookup_join(claims, terms, ["policy_number"], spread_by=["claim_id"])
        .select(
            "claim_id",
            "policy_number",
            "accident_date",
            "inception_date",
            "expiration_date",
            finding,
        )
        .filter(all_not_null("finding"))
        .join(paid_totals, "claim_id", "left")
        .fillna(0, ["paid_amount"])
    )
