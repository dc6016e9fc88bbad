"""A log-normal severity model for settled claims, by loss type, claimant age and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.dates import month_start
from claimladder.functions.money import from_cents, to_cents
from claimladder.operators.calendar import Calendar
from claimladder.operators.lifecycle import closed_claims
from claimladder.sources.schemas import LOSS_TYPES
from claimladder.sources.warehouse import Warehouse

PLAUSIBLE_AGES = (16, 100)
CENTRAL_AGE = 45


def settled_costs(
    claims: DataFrame, payments: DataFrame, transactions: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return closed claims with a positive cost, with `log_cost`, `age` centred on `CENTRAL_AGE` and `weather`."""
    costs = (
        payments.groupBy("claim_id")
        .agg(F.sum(to_cents("payment_amount")).alias("cents"))
        .filter("cents > 0")
    )
    return (
        claims.filter(
            F.col("loss_type").isin(*LOSS_TYPES)
            & F.col("claimant_age").between(*PLAUSIBLE_AGES)
        )
        .withColumn("month", month_start("accident_date"))
        .join(calendar.lookup(month="date_month", weather="is_weather_event"), "month")
        .join(closed_claims(transactions), "claim_id", "left_semi")
        .join(costs, "claim_id")
        .select(
            "loss_type",
            "weather",
            (F.col("claimant_age") - CENTRAL_AGE).alias("age"),
            F.ln(from_cents("cents")).alias("log_cost"),
        )
    )


def fit_severity(costs: DataFrame) -> DataFrame:
    """Fit log_cost = mu + age_effect * age + weather_effect * weather by least squares, per loss type, in one pass.

    The model is two parallel lines, one per value of `weather`, so it can be computed from the moments of those two
    groups. It is identifiable if and only if both groups exist and age varies within at least one of them.
    """
    moments = costs.groupBy("loss_type", "weather").agg(
        F.count("*").alias("n"),
        F.avg("age").alias("age"),
        F.avg("log_cost").alias("log_cost"),
        F.regr_sxx("log_cost", "age").alias("sxx"),
        F.regr_sxy("log_cost", "age").alias("sxy"),
        F.regr_syy("log_cost", "age").alias("syy"),
        (F.min("age") < F.max("age")).alias("age_varies"),
    )
    is_identifiable = (F.count("*") == 2) & F.bool_or("age_varies") & (F.sum("n") >= 4)
    slope = F.when(is_identifiable, F.try_divide(F.sum("sxy"), F.sum("sxx")))
    base_mu, weather_mu = (
        agg("log_cost", "weather") - slope * agg("age", "weather")
        for agg in (F.min_by, F.max_by)
    )
    rss = F.sum("syy") - slope * F.sum("sxy")
    return moments.groupBy("loss_type").agg(
        F.sum("n").alias("n_claims"),
        base_mu.alias("mu"),
        slope.alias("age_effect"),
        (weather_mu - base_mu).alias("weather_effect"),
        F.when(
            is_identifiable,
            F.sqrt(F.try_divide(F.greatest(rss, F.lit(0.0)), F.sum("n") - 3)),
        ).alias("sigma"),
    )


def severity_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and store the log-normal parameters of claim cost for each loss type."""
    book = Book.at(spark, source)
    fitted = fit_severity(
        settled_costs(book.claims, book.payments, book.transactions, book.calendar)
    )
    return Warehouse.open(spark, target, "severity_model").write_table(
        "severity_parameters", fitted
    )
