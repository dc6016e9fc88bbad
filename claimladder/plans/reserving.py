"""Loss triangles, development factors and ultimate loss estimates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimladder.book import EXTRACT_DATE, Book
from claimladder.operators import (
    chain_ladder,
    development,
    enrich,
    exposure,
    hindsight,
    ledger,
    ratios,
    reserving,
    runoff,
    snapshots,
    triangles,
)

SEGMENTS = ("region", "loss_type")


def loss_entries(book: Book, by: Sequence[str] = ()) -> DataFrame:
    """Build ledger entries for payments and year-end reserves; `by` accepts any claim columns and `region`."""
    claims = (
        enrich.with_region(book.claims, book.policies)
        if "region" in by
        else book.claims
    )
    movements = ledger.build_movements(
        book.payments, book.reserves_in(book.calendar.decembers), book.calendar
    )
    return ledger.entries(claims, movements, by)


def paid_entries(book: Book) -> DataFrame:
    return ledger.entries(
        book.claims, ledger.paid_movements(book.payments, book.calendar)
    )


def build_incurred_triangle(book: Book, by: Sequence[str] = ()) -> DataFrame:
    return triangles.incurred_triangle(loss_entries(book, by), book.calendar, by)


def materialise_incurred_triangle(book: Book, by: Sequence[str] = ()) -> DataFrame:
    return chain_ladder.materialise_triangle(build_incurred_triangle(book, by), by)


def claim_incurred(spark: SparkSession, source: str) -> DataFrame:
    """Compute each claim's paid, reserved and incurred amounts at every year end."""
    book = Book.at(spark, source)
    return development.claim_incurred(
        book.claims, book.payments, book.reserves, book.calendar
    )


def link_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute each accident year's age-to-age link ratios, used to select development factors."""
    pairs = chain_ladder.link_pairs(build_incurred_triangle(Book.at(spark, source)))
    return pairs.withColumnsRenamed(
        {"value_from": "incurred_from", "value_to": "incurred_to"}
    )


def average_ldf(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean link ratio for each development step."""
    return chain_ladder.average_ldf(link_pairs(spark, source))


def cumulative_ldf_to_ultimate(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean development factors and the corresponding age-to-ultimate factors."""
    return chain_ladder.mean_factors(build_incurred_triangle(Book.at(spark, source)))


def volume_weighted_ldf(spark: SparkSession, source: str) -> DataFrame:
    """Compute volume-weighted development factors and the corresponding age-to-ultimate factors."""
    return chain_ladder.weighted_factors(
        build_incurred_triangle(Book.at(spark, source))
    )


def latest_diagonal(spark: SparkSession, source: str) -> DataFrame:
    """Return the incurred triangle's cells at the latest valuation."""
    return chain_ladder.latest_diagonal(build_incurred_triangle(Book.at(spark, source)))


def ultimate_by_valuation(spark: SparkSession, source: str) -> DataFrame:
    """Project every cell of the incurred triangle using the same running factors as the marts."""
    triangle = materialise_incurred_triangle(Book.at(spark, source))
    return chain_ladder.ultimate_by_valuation(
        triangle, chain_ladder.running_factors(triangle)
    )


def regional_loss_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compute each region's loss ratio from its own projected losses and earned premium."""
    book = Book.at(spark, source)
    triangle = materialise_incurred_triangle(book, ["region"])
    factors = chain_ladder.mean_factors(triangles.combine_segments(triangle))
    return ratios.regional_loss_ratio(
        triangle, factors, exposure.exposure_summary(book.exposure, book.policies)
    )


def segment_triangles(spark: SparkSession, source: str) -> DataFrame:
    """Build incurred triangles by region and loss type, with subtotals and a grand total."""
    book = Book.at(spark, source)
    return triangles.segment_triangles(
        loss_entries(book, SEGMENTS), book.calendar, SEGMENTS
    )


def segment_ultimates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate ultimate losses and IBNR by region and loss type, using segment-specific factors."""
    return reserving.segment_ultimates(
        materialise_incurred_triangle(Book.at(spark, source), SEGMENTS), SEGMENTS
    )


def quarterly_paid_chain_ladder(
    spark: SparkSession, source: str, *, cutoff: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate ultimate losses by accident quarter from paid losses only."""
    book = Book.at(spark, source)
    triangle = triangles.quarterly_paid_triangle(
        paid_entries(book), book.calendar, cutoff
    )
    return reserving.quarterly_paid_ultimates(
        chain_ladder.materialise_triangle(triangle)
    )


def reported_count_triangle(
    spark: SparkSession, source: str, *, cutoff: date = EXTRACT_DATE
) -> DataFrame:
    """Develop reported claim counts to ultimate to account for claims not yet reported."""
    triangle = triangles.reported_count_triangle(Book.at(spark, source).claims, cutoff)
    return reserving.ultimate_claim_counts(chain_ladder.materialise_triangle(triangle))


def carried_reserve_triangle(spark: SparkSession, source: str) -> DataFrame:
    """Build the incurred triangle, forward-filling reserves where December snapshots are missing."""
    book = Book.at(spark, source)
    return snapshots.carried_reserve_triangle(
        book.claims, book.payments, book.reserves, book.calendar
    )


def reserve_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Refit the chain ladder at each past year end and compare it with actual subsequent development."""
    return reserving.backtest(materialise_incurred_triangle(Book.at(spark, source)))


def reserve_runoff_test(spark: SparkSession, source: str) -> DataFrame:
    """Compare each past year-end reserve with payments and outstanding reserves at every later year end."""
    book = Book.at(spark, source)
    return hindsight.reserve_runoff(loss_entries(book), book.calendar)


def mack_standard_error(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each accident year's ultimate loss with Mack's standard error and a 95% interval."""
    return reserving.mack_standard_error(
        materialise_incurred_triangle(Book.at(spark, source))
    )


def bornhuetter_ferguson(spark: SparkSession, source: str) -> DataFrame:
    """Estimate Bornhuetter-Ferguson ultimates, using earned premium to stabilise immature accident years."""
    book = Book.at(spark, source)
    return reserving.bornhuetter_ferguson(
        materialise_incurred_triangle(book), exposure.premium_by_year(book.exposure)
    )


def tail_factor_fit(spark: SparkSession, source: str) -> DataFrame:
    """Extrapolate ultimates beyond the oldest observed age by fitting a decay curve to the development factors."""
    return reserving.tail_ultimates(
        materialise_incurred_triangle(Book.at(spark, source))
    )


def reserve_rollforward(
    spark: SparkSession, source: str, *, cutoff: date = EXTRACT_DATE
) -> DataFrame:
    """Build the monthly reserve roll-forward for each accident year."""
    book = Book.at(spark, source)
    months = [month for month in book.calendar.months if month <= cutoff]
    entries = ledger.entries(
        book.claims,
        ledger.build_movements(book.payments, book.reserves, book.calendar, months),
    )
    return triangles.reserve_rollforward(entries, book.calendar, cutoff)


def valuation_schedule(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = EXTRACT_DATE,
    max_months: int = runoff.MAX_MONTHS
) -> DataFrame:
    """Generate the first `max_months` monthly anniversaries of each claim's accident date, up to the cutoff."""
    return runoff.valuation_schedule(Book.at(spark, source).claims, cutoff, max_months)


def paid_as_of(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = EXTRACT_DATE,
    max_months: int = runoff.MAX_MONTHS
) -> DataFrame:
    """Compute each claim's cumulative payments at every scheduled valuation date, without inflation adjustment."""
    book = Book.at(spark, source)
    return runoff.paid_as_of(book.claims, book.payments, cutoff, max_months)


def formula_reserves(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = EXTRACT_DATE,
    max_months: int = runoff.MAX_MONTHS
) -> DataFrame:
    """Compute benchmark case and expense reserves per claim and month using a learning curve."""
    book = Book.at(spark, source)
    claims = runoff.with_expected_loss(book.claims, book.periods)
    return runoff.formula_reserves(
        runoff.paid_as_of(claims, book.payments, cutoff, max_months, ["expected_loss"])
    )
