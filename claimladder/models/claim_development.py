"""Predict a claim's incurred amount two years after its first year end.

The prediction is the first estimate times the median development factor of earlier claims in the same segment,
defined by reserve share band, accident quarter and loss type. Medians minimise absolute
error and are robust to a few very large claims. Sparse segments fall back to a coarser grouping,
and ultimately to the whole portfolio.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import sum_columns
from claimladder.functions.money import from_cents
from claimladder.models import loss_class
from claimladder.operators import ledger
from claimladder.operators.calendar import Calendar
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Warehouse

LAST_TRAINING_YEAR = 2021
MIN_SIMILAR_CLAIMS = 30

# Ordered from most to least predictive. Level n of the model uses the first n.
FEATURES = ("reserve_band", "accident_quarter", "loss_class")

# Development ratios are binned on a log scale in 0.1% steps, which keeps the histogram small without capping them.
_STEPS_PER_LOG = 1000


def build_claim_outcomes(
    claims: DataFrame,
    payments: DataFrame,
    reserves: DataFrame,
    calendar: Calendar,
    last_training_year: int,
) -> DataFrame:
    """Return features at the first year end and the outcome two years later, for claims with a positive estimate."""
    classified = claims.withColumn("loss_class", loss_class())
    entries = ledger.posted_entries(
        classified, ledger.build_movements(payments, reserves, calendar), ["loss_class"]
    )
    year = F.col("accident_year")
    valuations = (
        entries.withColumn("accident_year", F.year("accident_month"))
        .filter(year.isin(calendar.closed_years))
        .groupBy(
            "claim_id",
            "accident_year",
            F.quarter("accident_month").alias("accident_quarter"),
            "loss_class",
        )
        .agg(
            F.sum(ledger.incurred_at_year_end(year)).alias("first_cents"),
            F.sum(ledger.incurred_at_year_end(year + 2)).alias("later_cents"),
            F.expr(
                "sum(IF(year(month) = accident_year, reserve_cents, 0)) AS first_reserve_cents"
            ),
        )
        .filter("first_cents > 0")
    )
    has_label = (year + 2).isin(calendar.closed_years)
    reserved_share = F.col("first_reserve_cents") / F.col("first_cents")
    band = (
        F.when(reserved_share <= 0, 0)
        .when(reserved_share >= 1, 5)
        .otherwise(F.ceil(reserved_share * 4))
    )
    return valuations.withColumn("reserve_band", band).select(
        "claim_id",
        "accident_year",
        F.when(~has_label, "score")
        .when(year <= last_training_year, "train")
        .otherwise("test")
        .alias("data_split"),
        from_cents("first_cents").alias("first_incurred"),
        F.when(has_label, from_cents("later_cents")).alias("actual_incurred"),
        *FEATURES,
    )


def fit_factors(training: DataFrame) -> DataFrame:
    """Compute the weighted median development `factor` of each sufficiently large segment at each grouping `level`.

    Claims are weighted by the square root of their size: large claims account for most of the error, but one
    outlier must not dominate its segment. Weights are integers, so the medians do not depend on row order.
    """
    log_bin = F.rint(F.ln(F.expr("actual_incurred / first_incurred")) * _STEPS_PER_LOG)
    ratio = F.when(
        F.col("actual_incurred") > 0, F.exp(log_bin / _STEPS_PER_LOG)
    ).otherwise(0.0)
    level = sum(1 - F.grouping(name) for name in FEATURES).cast("int")
    segment_window = Window.partitionBy("level", *FEATURES)
    reaches_median = 2 * F.sum("weight").over(segment_window.orderBy("ratio")) >= F.sum(
        "weight"
    ).over(segment_window)
    return (
        training.withColumn("ratio", ratio)
        .groupingSets(
            [[*FEATURES[:n], "ratio"] for n in range(len(FEATURES) + 1)],
            *FEATURES,
            "ratio",
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("n_claims"),
            F.expr("sum(ceil(sqrt(first_incurred))) AS weight"),
        )
        .withColumn("upper_half", F.when(reaches_median, F.col("ratio")))
        .groupBy("level", *FEATURES)
        .agg(*sum_columns("n_claims"), F.min("upper_half").alias("factor"))
        .filter((F.col("n_claims") >= MIN_SIMILAR_CLAIMS) | (F.col("level") == 0))
    )


def predict(claims: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `predicted_incurred` using each claim's most specific matching segment. There are about 150 segments.

    Falls back to the first estimate only if the training set was empty.
    """
    levels = range(len(FEATURES), 0, -1)
    scored = claims
    for level in levels:
        segments = factors.filter(F.col("level") == level).select(
            *FEATURES[:level], F.col("factor").alias(f"_{level}")
        )
        scored = scored.join(F.broadcast(segments), list(FEATURES[:level]), "left")
    portfolio_factor = factors.filter("level = 0").select("factor").scalar()
    factor = F.coalesce(
        *(f"_{level}" for level in levels), portfolio_factor, F.lit(1.0)
    )
    return scored.select(
        *claims.columns, (F.col("first_incurred") * factor).alias("predicted_incurred")
    )


def claim_development_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Fit the model on older accident years, store it and score every claim with the stored model."""
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "claim_development_model")
    claims = materialized(
        build_claim_outcomes(
            book.claims, book.payments, book.reserves, book.calendar, last_training_year
        )
    )
    factors = warehouse.write_table(
        "claim_development_factors", fit_factors(claims.filter("data_split = 'train'"))
    )
    return predict(claims, factors).drop(*FEATURES)
