"""Project the future payments of every open claim with a Markov chain fitted to claim histories.

At a year end a claim is `reserved` if it holds a positive reserve, and `unreserved` if it is open without one.
Otherwise it is `closed` in the year of its closing event and `settled` after that; the two differ in how
likely they are to reopen or to have recoveries. A settled claim with no further recorded activity is `finished`,
the only absorbing state, which pays nothing.

For each loss type, age and state, the one-year transition probabilities, payments and closing reserves are estimated
from history. Amounts are proportional to the reserve for reserved claims, and per claim otherwise. They are
indexed for inflation, as in the triangles.
"""

import logging
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions import sum_columns
from claimladder.functions.dates import development_year
from claimladder.functions.money import from_cents
from claimladder.models import LOSS_CLASSES, loss_class
from claimladder.operators import ledger
from claimladder.operators.calendar import Calendar
from claimladder.operators.joins import union_by_name
from claimladder.operators.lifecycle import CLOSED_STEP, latest_step, status_events
from claimladder.operators.series import running_totals
from claimladder.sources.scratch import materialized
from claimladder.sources.warehouse import Warehouse

OPEN_STATES = ("reserved", "unreserved")
STATES = (*OPEN_STATES, "closed", "settled", "finished")

# Number of years projected individually; all later payments are aggregated into a remainder row.
HORIZON_YEARS = 15

# Claims at or beyond this development year are pooled into one age group.
MATURE_AGE = 6

# Prior weight, in claims, used to shrink each group's estimates towards those of its parent group.
PRIOR_CLAIMS = 10

_PATTERN_COLUMNS = (
    *("loss_class", "age", "state", "years_ahead", "is_remainder", "runs_off"),
    *("probability_open", "paid_per_claim", "paid_per_reserve"),
)

logger = logging.getLogger(__name__)


def build_claim_year_states(
    claims: DataFrame,
    movements: DataFrame,
    transactions: DataFrame,
    calendar: Calendar,
    valuation_year: int,
    mature_age: int = MATURE_AGE,
) -> DataFrame:
    """Return each claim's state, reserve and annual payments at every year end since its first activity."""
    monthly = (
        movements.groupBy("claim_id", "month")
        .agg(*sum_columns(*ledger.AMOUNTS))
        .withColumn("year", F.year("month"))
    )
    statuses = status_events(transactions).groupBy(
        "claim_id", F.year("event_timestamp").alias("year")
    )
    running_window = (
        Window.partitionBy("claim_id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    changes = (
        union_by_name([monthly, statuses.agg(latest_step().alias("step"))])
        .where(F.col("year") <= valuation_year)
        .repartition("claim_id")
        .join(ledger.claims_with_accident_month(claims, ["loss_type"]), "claim_id")
        .where("month IS NULL OR month >= accident_month")
        .groupBy(
            "claim_id",
            F.year("accident_month").alias("accident_year"),
            "loss_type",
            "year",
        )
        .agg(
            F.max("step").alias("step"),
            F.count("step").alias("has_event"),
            *sum_columns(*ledger.AMOUNTS),
        )
        .fillna(0, list(ledger.AMOUNTS))
        .withColumn("step", F.last("step", ignorenulls=True).over(running_window))
        .withColumn("last_year", F.max("year").over(Window.partitionBy("claim_id")))
    )
    state = (
        F.when(F.col("reserve_cents") > 0, "reserved")
        .when(F.col("step") != CLOSED_STEP, "unreserved")
        .when(F.col("has_event") > 0, "closed")
        .when(
            F.col("step") == CLOSED_STEP,
            F.expr("IF(year < last_year, 'settled', 'finished')"),
        )
    )
    age = development_year("accident_year", "year")
    dense = running_totals(
        changes,
        ["claim_id"],
        "year",
        valuation_year,
        {},
        balances=["has_event", *ledger.AMOUNTS],
    )
    return dense.where(
        F.col("year").isin(calendar.closed_years) & (age >= 1) & state.isNotNull()
    ).select(
        "claim_id",
        "accident_year",
        "loss_type",
        loss_class().alias("loss_class"),
        "year",
        F.least(age, F.lit(mature_age)).alias("age"),
        state.alias("state"),
        F.greatest("reserve_cents", F.lit(0)).alias("reserve_cents"),
        "paid_cents",
    )


def aggregate_transitions(claim_years: DataFrame) -> DataFrame:
    """Aggregate one-year transitions by loss class, age and state, giving at most 25 rows per age."""
    next_row = F.lead(F.struct("year", "state", *ledger.AMOUNTS)).over(
        Window.partitionBy("claim_id").orderBy("year")
    )
    return (
        claim_years.withColumn("next", next_row)
        .where("next.year = year + 1")
        .groupBy("loss_class", "age", "state")
        .agg(
            F.count("*").alias("n_claims"),
            from_cents(F.sum("reserve_cents")).alias("reserve"),
            *(
                F.count_if(F.col("next.state") == state).alias(f"n_to_{state}")
                for state in STATES
            ),
            from_cents(F.sum("next.reserve_cents")).alias("next_reserve"),
            from_cents(F.sum("next.paid_cents")).alias("next_paid"),
        )
    )


def _smoothed_means(transitions: DataFrame, mature_age: int) -> dict[str, np.ndarray]:
    """Return the smoothed per-claim mean of each metric, as an array indexed by loss class, age and state."""
    metrics = (
        "n_claims",
        "reserve",
        *(f"n_to_{state}" for state in STATES),
        "next_reserve",
        "next_paid",
    )
    totals = np.zeros((len(LOSS_CLASSES), mature_age, len(STATES), len(metrics)))
    for row in transitions.collect():
        totals[
            LOSS_CLASSES.index(row.loss_class), row.age - 1, STATES.index(row.state)
        ] = [row[m] for m in metrics]
    # Default prior: without any history, a claim pays its reserve within a year and is then finished.
    means = np.zeros(totals.shape[2:])
    means[:, [metrics.index("n_claims"), metrics.index("n_to_finished")]] = 1
    means[0, [metrics.index("reserve"), metrics.index("next_paid")]] = 1
    for group_totals in (totals.sum(axis=(0, 1)), totals.sum(axis=0), totals):
        means = (group_totals + PRIOR_CLAIMS * means) / (
            group_totals[..., :1] + PRIOR_CLAIMS
        )
    return dict(zip(metrics, np.moveaxis(means, -1, 0)))


def _expected_remaining_payments(
    transition_matrices: np.ndarray, payments: np.ndarray
) -> np.ndarray | None:
    """Return total future payments by age per unit of each state vector component, or None if they diverge.

    The transition matrix is constant from the last age on, so the tail payments form a geometric series.
    """
    transient_matrix = transition_matrices[-1].copy()
    transient_matrix[STATES.index("finished")] = 0
    if np.abs(np.linalg.eigvals(transient_matrix)).max() >= 1:
        return None
    totals = [
        np.linalg.solve(np.eye(len(transient_matrix)) - transient_matrix, payments[-1])
    ]
    for matrix, paid in zip(transition_matrices[-2::-1], payments[-2::-1]):
        totals.append(paid + matrix @ totals[-1])
    return np.array(totals[::-1])


def build_payment_patterns(
    transitions: DataFrame,
    horizon_years: int = HORIZON_YEARS,
    mature_age: int = MATURE_AGE,
) -> DataFrame:
    """Project the chain from each loss class, age and open state: one row per future year, plus a remainder row.

    A claim's state vector holds its state probabilities followed by its expected reserve. Annual transitions and
    payments are linear in that vector, so a claim pays `paid_per_claim` plus its reserve times `paid_per_reserve`.
    """
    means = _smoothed_means(transitions, mature_age)

    def state_coefficients(metric: str) -> np.ndarray:
        per_reserve = means[metric][..., :1] / means["reserve"][..., :1]
        return np.concatenate(
            [np.zeros_like(per_reserve), means[metric][..., 1:], per_reserve], axis=-1
        )

    probs = [
        np.pad(means[f"n_to_{state}"], [(0, 0), (0, 0), (0, 1)]) for state in STATES
    ]
    matrices = np.stack([*probs, state_coefficients("next_reserve")], axis=-1)
    payments = state_coefficients("next_paid")
    rows = []
    for class_idx, class_name in enumerate(LOSS_CLASSES):
        remaining_payments = _expected_remaining_payments(
            matrices[class_idx], payments[class_idx]
        )
        if not (runs_off := remaining_payments is not None):
            logger.warning(
                "Mature %s claims do not run off, so their payments have no finite total.",
                class_name,
            )
        for age, (state_idx, state) in product(
            range(mature_age), enumerate(OPEN_STATES)
        ):
            ages = np.minimum(age + np.arange(horizon_years + 1), mature_age - 1)
            vectors = np.eye(len(STATES) + 1)[[state_idx, -1]]
            for years_ahead, age_idx in enumerate(ages[:-1], 1):
                paid = vectors @ payments[class_idx, age_idx]
                vectors = vectors @ matrices[class_idx, age_idx]
                probability_open = vectors[0, : len(OPEN_STATES)].sum()
                rows.append(
                    (
                        class_name,
                        age + 1,
                        state,
                        years_ahead,
                        False,
                        runs_off,
                        probability_open,
                        *paid,
                    )
                )
            remainder = (
                vectors @ remaining_payments[ages[-1]] if runs_off else (np.nan, np.nan)
            )
            rows.append(
                (
                    class_name,
                    age + 1,
                    state,
                    horizon_years + 1,
                    True,
                    runs_off,
                    0.0,
                    *remainder,
                )
            )
    columns = [pa.array(np.array(column), from_pandas=True) for column in zip(*rows)]
    return transitions.sparkSession.createDataFrame(
        pa.table(columns, list(_PATTERN_COLUMNS))
    )


def project_payments(open_claims: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the expected payment and the probability of being open for each open claim and future year."""
    reserve = from_cents("reserve_cents")
    return open_claims.join(
        F.broadcast(patterns), ["loss_class", "age", "state"]
    ).select(
        "claim_id",
        "accident_year",
        "loss_type",
        reserve.alias("booked_reserve"),
        F.expr("int(year + years_ahead) AS payment_year"),
        "probability_open",
        (F.col("paid_per_claim") + reserve * F.col("paid_per_reserve")).alias(
            "expected_payment"
        ),
        "is_remainder",
        "runs_off",
    )


def open_claim_cash_flows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    valuation_year: int | None = None,
    horizon_years: int = HORIZON_YEARS,
    mature_age: int = MATURE_AGE,
) -> DataFrame:
    """Project annual payments for every claim that is open at a year end, by default the calendar's last.

    A claim's last row is flagged `is_remainder` and holds all payments after `horizon_years`, so the claim's total
    does not depend on that horizon. Claims of `mature_age` development years and older are pooled to estimate the
    tail. If the mature reserves of a loss type do not decay, its claims have no finite total: `runs_off` is then
    false and the remainder null.

    No data after that year end is used, so an earlier `valuation_year` gives a back-test.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "open_claim_cash_flows")
    year = valuation_year or book.calendar.last_closed_year
    movements = ledger.build_movements(book.payments, book.reserves, book.calendar)
    claim_years = materialized(
        build_claim_year_states(
            book.claims, movements, book.transactions, book.calendar, year, mature_age
        )
    )
    transitions = warehouse.write_table(
        "claim_transitions", aggregate_transitions(claim_years)
    )
    open_claims = claim_years.where(
        (F.col("year") == year) & F.col("state").isin(*OPEN_STATES)
    )
    return project_payments(
        open_claims, build_payment_patterns(transitions, horizon_years, mature_age)
    )
