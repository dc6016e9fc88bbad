"""Earned exposure and premium."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions import sum_columns
from claimladder.functions.dates import month_index
from claimladder.functions.keys import all_not_null
from claimladder.functions.money import exact_sum
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import preaggregated_join

_EARNED_COLUMNS = ("earned_exposure", "earned_premium")


def earn_exposure(
    policies: DataFrame,
    calendar: Calendar,
    include_expiry_month: bool = True,
    cutoff: date = date.max,
) -> DataFrame:
    """Expand each policy term into calendar months, each earning 1/12 of an exposure year and 1/12 of the premium.

    The inception and expiry months are both included, so a one-year policy earns 13 months unless
    `include_expiry_month` is False. A missing expiration date defaults to 12 months after inception.
    """
    inception_index = month_index("inception_date")
    expiry_index = F.coalesce(month_index("expiration_date"), inception_index + 12)
    policy_terms = policies.filter(all_not_null("inception_date")).select(
        "policy_number",
        "premium_amount",
        expiry_index.alias("expiry"),
        F.greatest(inception_index, F.lit(calendar.first_index)).alias("first"),
        F.least(
            expiry_index if include_expiry_month else expiry_index - 1,
            F.lit(calendar.last_index(cutoff)),
        ).alias("last"),
    )
    return (
        policy_terms.filter(F.col("first") <= F.col("last"))
        .withColumn("month_index", F.explode(F.sequence("first", "last")))
        .join(calendar.by_index("date_month"), "month_index")
        .select(
            "policy_number",
            "date_month",
            F.lit(1 / 12).alias("earned_exposure"),
            (F.col("premium_amount") / 12).alias("earned_premium"),
            (F.col("month_index") == F.col("expiry")).alias("is_expiry_month"),
        )
    )


def exposure_summary(exposure: DataFrame, policies: DataFrame) -> DataFrame:
    """Aggregate earned exposure and premium by region and year earned, which is treated as the accident year."""
    exposure_with_year = exposure.select(
        "policy_number", F.year("date_month").alias("accident_year"), *_EARNED_COLUMNS
    )
    joined_df = preaggregated_join(
        exposure_with_year,
        policies.select("policy_number", "region"),
        "policy_number",
        _EARNED_COLUMNS,
        "left",
    )
    return joined_df.groupBy("accident_year", "region").agg(
        *sum_columns(*_EARNED_COLUMNS)
    )


def premium_by_year(exposure: DataFrame) -> DataFrame:
    """Sum earned premium by year, from either booked exposure or the output of `exposure_summary`."""
    year = (
        F.col("accident_year")
        if "accident_year" in exposure.columns
        else F.year("date_month")
    )
    return exposure.groupBy(year.alias("accident_year")).agg(
        exact_sum("earned_premium").alias("earned_premium")
    )
