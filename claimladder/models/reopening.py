"""Predict the probability that a claim reopens within 180 days of its first closure."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import coalesce_zero
from claimladder.functions.dates import date_literal
from claimladder.models import loss_class
from claimladder.operators.joins import lookup_join
from claimladder.operators.lifecycle import status_events
from claimladder.sources.files import unique_path
from claimladder.sources.schemas import LOSS_TYPES
from claimladder.sources.scratch import checkpointed, materialized
from claimladder.sources.warehouse import Warehouse

HORIZON_DAYS = 180
TEST_FROM = date(2023, 1, 1)
SCORE_FROM = date(2025, 7, 1)
MODEL_FOLDER_MARKER = "reopen_model"

FEATURES = ("loss_class", "closed_by_rule", "was_investigated", "weeks_open")


def first_closures(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each claim's first closure, with features as of `closed_at` and whether it `reopened` within the horizon.

    Every aggregate is a minimum or a maximum, so duplicate events have no effect and need no deduplication.
    """
    events = status_events(transactions)
    conditions = {
        "closed_at": "event_type = 'closed'",
        "closed_by_rule_at": "event_type = 'closed' AND auto_or_manual = 'auto rule'",
        "investigated_at": "event_type = 'investigation'",
        "first_seen_at": "true",
    }
    aggs = [
        F.expr(f"min(IF({condition}, event_timestamp, NULL)) AS {name}")
        for name, condition in conditions.items()
    ]
    closures = materialized(
        events.groupBy("claim_id").agg(*aggs).filter("closed_at IS NOT NULL")
    )
    reopenings = events.filter("event_type = 'reopened'").select(
        "claim_id", "event_timestamp"
    )
    reopened_claims = (
        lookup_join(
            reopenings,
            closures.select("claim_id", "closed_at"),
            ["claim_id"],
            ["event_timestamp"],
            "inner",
        )
        .filter(
            f"event_timestamp > closed_at AND event_timestamp <= closed_at + INTERVAL {HORIZON_DAYS} DAYS"
        )
        .selectExpr("claim_id", "true AS reopened")
        .distinct()
    )
    days_open = F.datediff(
        "closed_at", F.least("reported_date", F.col("first_seen_at").cast("date"))
    )
    return (
        closures.join(claims, "claim_id")
        .join(reopened_claims, "claim_id", "left")
        .select(
            "claim_id",
            "closed_at",
            F.expr("nvl(reopened, false) AS reopened"),
            loss_class().alias("loss_class"),
            F.expr("closed_by_rule_at <=> closed_at AS closed_by_rule"),
            F.expr("nvl(investigated_at <= closed_at, false) AS was_investigated"),
            F.ceil(coalesce_zero(days_open) / 7).alias("weeks_open"),
        )
    )


def _feature_vector() -> Column:
    flags = [
        *(F.col("loss_class") == name for name in LOSS_TYPES),
        F.col("closed_by_rule"),
        F.col("was_investigated"),
    ]
    return array_to_vector(
        F.array(*(flag.cast("double") for flag in flags), F.log1p("weeks_open"))
    ).alias("features")


def fit_reopening(training: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the distinct feature combinations, weighted by frequency.

    Their number is bounded by the time span, so the optimiser never rescans the claims. A pseudo-count of 0.5
    per class is added as a prior, which keeps the fit finite when one class is missing from the training data.
    """
    pattern_counts = training.groupBy(*FEATURES, "reopened").agg(
        F.count("*").cast("double").alias("weight")
    )
    prior = training.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "'other'", "false", "false", "26L", "id = 1", "0.5D"
    )
    sorted_counts = (
        pattern_counts.union(prior)
        .repartition(1)
        .sortWithinPartitions(*pattern_counts.columns)
    )
    examples = sorted_counts.select(
        _feature_vector(), F.col("reopened").cast("double").alias("label"), "weight"
    )
    return LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(
        checkpointed(examples)
    )


def reopen_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    test_from: date = TEST_FROM,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Fit the model on closures before `test_from`, store it and score every closure with the stored model.

    Closures from `score_from` on are too recent for their outcome to be known.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "reopen_model")
    closed_on = F.col("closed_at").cast("date")
    split = F.when(closed_on < date_literal(test_from), "train").when(
        closed_on < date_literal(score_from), "test"
    )
    closures = materialized(first_closures(book.claims, book.transactions))
    closures = closures.withColumn("data_split", split.otherwise("score"))
    with warehouse.draft() as draft:
        model_path = draft.marks[MODEL_FOLDER_MARKER] = unique_path(
            f"{draft.root}/reopen_model"
        )
        fit_reopening(closures.filter("data_split = 'train'")).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        closures.select("*", _feature_vector())
    )
    return scored.select(
        "claim_id",
        "closed_at",
        "data_split",
        F.expr("IF(data_split = 'score', NULL, reopened) AS reopened"),
        vector_to_array("probability")[1].alias("probability"),
    )
