"""Test hand-calculated results for a four-claim book and the effects of individual input changes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs import marts, movement
from claimladder.operators import (
    chain_ladder,
    development,
    enrich,
    exposure,
    ratios,
    triangles,
)
from claimladder.plans import handling, portfolio, reserving, stewardship
from claimladder.sources.warehouse import Warehouse
from tests.books import day, build_worked_example, write_book
from tests.comparing import assert_same_rows

EXPECTED_INCURRED = [
    (2021, 2021, 1, 102.0, 398.0, 500.0),
    (2021, 2022, 2, 732.0, 268.0, 1000.0),
    (2021, 2023, 3, 840.0, 260.0, 1100.0),
    (2022, 2022, 1, 210.0, 190.0, 400.0),
    (2022, 2023, 2, 750.0, 450.0, 1200.0),
    (2023, 2023, 1, 0.0, 300.0, 300.0),
]


@pytest.fixture(scope="module")
def built(spark, worked, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("marts"))
    spark.sql("CREATE DATABASE reports")
    marts.build_marts(spark, worked, warehouse.root, namespace="reports")
    return warehouse.version()


@pytest.fixture
def changed(spark, tmp_path):
    """Return a factory that builds the example Book with rows appended or tables replaced."""

    def make_book(overrides=None, **extra_rows) -> Book:
        tables = {
            name: [*rows, *extra_rows.get(name, [])]
            for name, rows in build_worked_example().items()
        }
        return Book.at(spark, write_book(tmp_path, tables | (overrides or {})))

    return make_book


@pytest.fixture
def extended(tmp_path):
    """Return a factory that writes the example tables with extra rows and returns their directory."""

    def write_extended_book(**extra_rows) -> str:
        tables = build_worked_example()
        return write_book(
            tmp_path,
            tables
            | {
                name: [*tables.get(name, []), *rows]
                for name, rows in extra_rows.items()
            },
        )

    return write_extended_book


def test_views_are_published_by_name(spark, built):
    inflated_rows = spark.sql(
        "SELECT payment_amount_inflated FROM enrich_payments ORDER BY payment_id"
    ).collect()
    assert [row[0] for row in inflated_rows] == [
        102,
        210,
        420,
        108,
        315,
        -105,
        540,
        None,
    ]
    assert spark.table("development_axes").count() == 81


def test_catalog_marts_are_visible_to_other_sessions(spark, built):
    assert_same_rows(
        spark.newSession().table("reports.incurred_triangle"), EXPECTED_INCURRED
    )


def test_paid_triangle_decreases_when_claim_development_passes_calendar_end(built):
    ranges = [
        (2021, 0, 2, 0.0, 2),
        (2021, 3, 5, 102.0, 2),
        (2021, 6, 10, 522.0, 2),
        (2021, 11, 24, 732.0, 2),
        (2021, 25, 25, 840.0, 2),
        (2021, 26, 33, 312.0, 1),
        (2022, 0, 1, 0.0, 1),
        (2022, 2, 6, 210.0, 1),
        (2022, 7, 18, 750.0, 1),
        (2023, 0, 1, 0.0, 1),
    ]
    expected = [
        (year, month, paid, n)
        for year, start, end, paid, n in ranges
        for month in range(start, end + 1)
    ]
    assert_same_rows(built.read("paid_triangle"), expected)


def test_marts_are_stored_sorted_by_grain(built):
    assert [
        tuple(row) for row in built.read("incurred_triangle").collect()
    ] == EXPECTED_INCURRED


def test_marts_use_running_product_of_development_factors(built):
    assert_same_rows(
        built.read("cumulative_ldf"), [(1, 2, 2.5, 2.5), (2, 3, 1.1, 2.75)]
    )
    assert_same_rows(
        built.read("ultimate_loss"),
        [
            (2021, 2023, 3, 1100.0, 1.0, 1100.0),
            (2022, 2023, 2, 1200.0, 2.75, 3300.0),
            (2023, 2023, 1, 300.0, 2.5, 750.0),
        ],
    )


def test_loss_ratios(built):
    assert_same_rows(
        built.read("loss_ratio_by_year").drop("latest_incurred", "cumulative_ldf"),
        [
            (2021, 2021, 1250.0, 2400.0, 0.5208),
            (2021, 2022, 2750.0, 2400.0, 1.1458),
            (2021, 2023, 1100.0, 2400.0, 0.4583),
            (2022, 2022, 1000.0, 4500.0, 0.2222),
            (2022, 2023, 3300.0, 4500.0, 0.7333),
            (2023, 2023, 750.0, 1600.0, 0.4688),
        ],
    )


def test_exposure_alignment_repeats_accident_year_ultimate_for_each_region(built):
    rows = [
        (2021, "North", 12, 1200.0, 1100.0),
        (2021, "South", 6, 1200.0, 1100.0),
        (2022, "North", 11, 3100.0, 3300.0),
        (2022, "South", 7, 1400.0, 3300.0),
        (2023, "East", 7, 700.0, 750.0),
        (2023, "North", 3, 900.0, 750.0),
    ]
    expected = [
        (year, region, n / 12, premium, loss, loss / premium)
        for year, region, n, premium, loss in rows
    ]
    assert_same_rows(built.read("exposure_alignment"), expected)


def test_standard_chain_ladder_multiplies_remaining_development_factors(spark, worked):
    ultimates_df = marts.chain_ladder_ultimate(spark, worked).select(
        "accident_year", "cumulative_ldf", "ultimate_loss"
    )
    assert_same_rows(
        ultimates_df, [(2021, 1.0, 1100.0), (2022, 1.1, 1320.0), (2023, 2.75, 825.0)]
    )


def test_volume_weighted_factors(built):
    factors_df = chain_ladder.weighted_factors(built.read("incurred_triangle"))
    assert_same_rows(factors_df, [(1, 2, 22 / 9, 22 / 9 * 1.1), (2, 3, 1.1, 1.1)])


def test_regional_loss_ratio_uses_per_region_losses(spark, worked):
    assert_same_rows(
        reserving.regional_loss_ratio(spark, worked).select(
            "accident_year", "region", "ultimate_loss", "loss_ratio"
        ),
        [
            (2021, "North", 312.0, 0.26),
            (2021, "South", 788.0, 788 / 1200),
            (2022, "North", 1320.0, 1320 / 3100),
            (2022, "South", None, None),
            (2023, "East", 825.0, 825 / 700),
            (2023, "North", None, None),
        ],
    )


def test_annual_policy_earns_thirteen_months_unless_expiry_month_is_excluded(
    spark, worked
):
    book = Book.at(spark, worked)
    assert exposure.earn_exposure(book.policies, book.calendar).count() == 13 * 3 + 7
    assert (
        exposure.earn_exposure(
            book.policies, book.calendar, include_expiry_month=False
        ).count()
        == 12 * 3 + 7
    )


def test_premium_rolls_up_from_regional_summary(spark, worked):
    book = Book.at(spark, worked)
    yearly_premium_df = exposure.premium_by_year(
        exposure.exposure_summary(book.exposure, book.policies)
    )
    assert_same_rows(
        yearly_premium_df, [(2021, 2400.0), (2022, 4500.0), (2023, 1600.0)]
    )


def test_orphan_and_early_payments_are_enriched_but_excluded_from_triangle(changed):
    book = changed(
        raw_payments=[
            ("Z1", "unknown", day("2022-01-01"), 9.0),
            ("Z2", "CL2", day("2021-10-31"), 9.0),
        ]
    )
    enriched_df = enrich.enrich_payments(
        book.payments, book.claims, book.calendar
    ).filter("payment_id LIKE 'Z%'")
    assert_same_rows(
        enriched_df.select("payment_id", "accident_year"), [("Z1", None), ("Z2", 2021)]
    )
    assert_same_rows(reserving.build_incurred_triangle(book), EXPECTED_INCURRED)


def test_pre_accident_payment_in_accident_month_is_included(changed):
    book = changed(raw_payments=[("Z", "CL2", day("2021-11-01"), 100.0)])
    triangle_df = triangles.paid_triangle(reserving.paid_entries(book), book.calendar)
    assert (
        triangle_df.filter("accident_year = 2021 AND dev_month = 0")
        .first()
        .paid_to_date
        == 102
    )


def test_december_31_accident_enters_second_development_year_on_january_1(changed):
    accidents = {"Z": day("2021-12-31"), "late": day("2024-01-01")}
    book = changed(
        raw_claims=[
            (claim_id, "P1", date, None, None, None)
            for claim_id, date in accidents.items()
        ]
    )
    axes_df = development.development_axes(
        development.cumulative_paid(book.claims, book.payments, book.calendar)
    )
    actual_df = axes_df.filter(
        "claim_id = 'late' OR claim_id = 'Z' AND valuation_month = '2022-01-01'"
    )
    assert_same_rows(
        actual_df.select(
            "development_month", "development_year", "development_quarter"
        ),
        [(1, 2, 1 / 3)],
    )


def test_snapshot_with_null_expense_reserve_contributes_no_reserve(changed):
    snapshots = [
        *build_worked_example()["raw_reserve_snapshot"][:-1],
        ("CL4", day("2023-12-02"), 270.0, None),
    ]
    book = changed({"raw_reserve_snapshot": snapshots})
    assert_same_rows(
        reserving.build_incurred_triangle(book),
        [*EXPECTED_INCURRED[:-1], (2023, 2023, 1, 0.0, 0.0, 0.0)],
    )


def test_reserve_is_not_carried_forward_to_years_without_entries(changed):
    book = changed(
        {
            "raw_payments": [],
            "raw_reserve_snapshot": build_worked_example()["raw_reserve_snapshot"][:1],
        }
    )
    actual_df = (
        reserving.build_incurred_triangle(book)
        .filter("accident_year = 2021")
        .select("dev_year", "reserve_amount")
    )
    assert_same_rows(actual_df, [(1, 198.0), (2, 0.0), (3, 0.0)])


def test_valuation_year_is_excluded_when_calendar_lacks_december(changed):
    book = changed({"raw_calendar": build_worked_example()["raw_calendar"][:-1]})
    assert_same_rows(
        reserving.build_incurred_triangle(book),
        [row for row in EXPECTED_INCURRED if row[1] < 2023],
    )


def test_second_december_snapshot_adds_reserve_without_double_counting_payments(
    changed,
):
    book = changed(raw_reserve_snapshot=[("CL1", day("2021-12-31"), 10.0, 1.0)])
    assert_same_rows(
        reserving.build_incurred_triangle(book),
        [(2021, 2021, 1, 102.0, 409.0, 511.0), *EXPECTED_INCURRED[1:]],
    )
    incurred_df = development.claim_incurred(
        book.claims, book.payments, book.reserves, book.calendar
    )
    assert incurred_df.filter("claim_id = 'CL1' AND valuation_year = 2021").count() == 2


def test_loss_ratio_is_null_for_zero_premium(spark, built):
    ultimates_df = chain_ladder.ultimate_by_valuation(
        built.read("incurred_triangle"), built.read("cumulative_ldf")
    )
    premium_df = spark.sql("SELECT 2021 AS accident_year, 0D AS earned_premium")
    assert {
        row.loss_ratio
        for row in ratios.loss_ratio_by_year(ultimates_df, premium_df).collect()
    } == {None}


@pytest.mark.parametrize("seed", range(3))
def test_premium_is_rounded_once_regardless_of_summation_order(spark, built, seed):
    premiums_by_year = {
        2021: [100.0, 0.0049996, 3e11, -3e11],
        2022: [1297.21 / 12] * 6,
        2023: [0.01 / 12] * 6006 + [7e10],
    }
    rows = [
        (year, amount)
        for year, amounts in premiums_by_year.items()
        for amount in amounts
    ]
    premium_df = spark.createDataFrame(
        rows, "accident_year int, earned_premium double"
    ).orderBy(F.rand(seed))
    ultimates_df = chain_ladder.ultimate_by_valuation(
        built.read("incurred_triangle"), built.read("cumulative_ldf")
    )
    ratio_rows = ratios.loss_ratio_by_year(
        ultimates_df, exposure.premium_by_year(premium_df)
    ).collect()
    assert {row.earned_premium for row in ratio_rows} == {
        100.0,
        648.61,
        70_000_000_005.01,
    }


def test_paid_as_of_includes_payment_on_valuation_date(spark, worked):
    rows = (
        reserving.paid_as_of(spark, worked, cutoff=day("2022-02-10"))
        .orderBy("claim_id", "dev_month")
        .collect()
    )
    assert [row.paid_amount for row in rows] == [0] * 3 + [100] * 8 + [300] + [0] * 3
    assert (rows[11].valuation_date, rows[14].valuation_date) == (
        day("2022-02-10"),
        day("2022-01-20"),
    )


def test_valuation_schedule_is_capped_at_ten_years_by_default(spark, worked):
    for options, expected_count in [({}, 120), ({"max_months": 1000}, 12 * 12 + 1)]:
        schedule_df = reserving.valuation_schedule(
            spark, worked, cutoff=day("2033-03-10"), **options
        )
        assert schedule_df.filter("claim_id = 'CL1'").count() == expected_count


def test_formula_reserve_is_recognized_share_of_mean_loss_minus_payments(
    spark, extended
):
    # Mean glass severity is exp(7.5 + 0.4**2 / 2) = 1958.63; 60% is recognized at month 0 and 62.16% at month 1.
    book_dir = extended(
        raw_payments=[
            ("Z1", "CL4", day("2023-12-01"), 1200.0),
            ("Z2", "CL4", day("2024-01-01"), 900.0),
        ]
    )
    reserves_df = reserving.formula_reserves(
        spark, book_dir, cutoff=day("2024-01-31")
    ).filter("claim_id = 'CL4'")
    assert_same_rows(
        reserves_df.select(
            "dev_month", "case_reserve_amount", "expense_reserve_amount"
        ),
        [(0, 1175.18, 117.52), (1, 17.52, 1.75), (2, 0.0, 0.0)],
    )


def test_earlier_macro_period_takes_precedence_and_null_end_date_is_unbounded(
    spark, extended
):
    periods = [
        ("covid_frequency", day("2021-01-01"), day("2021-03-01"), 0.7),
        ("covid_frequency", day("2021-03-01"), day("2021-11-01"), 0.5),
        ("travel", day("2022-06-01"), None, 1.1),
    ]
    assert_same_rows(
        portfolio.macro_factors(spark, extended(macro_periods=periods)).drop(
            "accident_month"
        ),
        [
            ("CL1", 0.7, 1.0, 1.0),
            ("CL2", 0.5, 1.0, 1.0),
            ("CL3", 1.0, 1.0, 1.1),
            ("CL4", 1.0, 1.0, 1.1),
        ],
    )


def test_payment_as_of_join_includes_same_day_status_but_only_prior_reserves(
    spark, extended
):
    events = [
        ("opened", "2022-06-05"),
        ("closed", "2022-08-25 23:00"),
        ("approved", "2022-08-25 23:00"),
    ]
    events += [("reopened", "2023-01-06")]
    rows = [
        (status, "CL3", status, datetime.fromisoformat(ts), None, None, None)
        for status, ts in events
    ]
    statuses_df = handling.payment_claim_status(
        spark, extended(raw_transactions=rows)
    ).filter("payment_id >= 'Y4'")
    assert_same_rows(
        statuses_df.select(
            "payment_id", "claim_status", "reserve_date", "case_reserve"
        ),
        [
            ("Y4", None, day("2022-12-20"), 240.0),
            ("Y5", "opened", None, None),
            ("Y6", "closed", None, None),
            ("Y7", "closed", day("2022-12-05"), 170.0),
            ("Y8", "reopened", day("2023-12-05"), 410.0),
        ],
    )


def test_snapshot_gaps_report_missing_months_and_year_ends(spark, extended):
    assert_same_rows(
        stewardship.snapshot_gaps(
            spark, extended(raw_reserve_snapshot=[("CL1", day("2023-02-10"), 1.0, 0.0)])
        ),
        [
            ("CL1", day("2022-01-01"), day("2022-10-01"), 10, 0, 198.0),
            ("CL1", day("2022-12-01"), day("2023-01-01"), 2, 1, 1089.0),
            ("CL2", day("2022-01-01"), day("2022-11-01"), 11, 0, 200.0),
            ("CL2", day("2023-01-01"), day("2023-11-01"), 11, 0, 268.0),
            ("CL3", day("2023-01-01"), day("2023-11-01"), 11, 0, 190.0),
        ],
    )


def test_bornhuetter_ferguson_adds_undeveloped_share_of_expected_losses(spark, worked):
    # Incurred losses of 2600 divided by used-up premium of 2400 + 4500 / 1.1 + 1600 / 2.75.
    loss_ratio = 143 / 389
    assert_same_rows(
        reserving.bornhuetter_ferguson(spark, worked).select(
            "accident_year", "expected_loss_ratio", "ultimate_loss"
        ),
        [
            (2021, loss_ratio, 1100.0),
            (2022, loss_ratio, 1200 + 58_500 / 389),
            (2023, loss_ratio, 300 + 145_600 / 389),
        ],
    )


def test_policy_coverage_includes_inception_and_expiration_dates(spark, extended):
    accidents = {
        "first": "2021-01-15",
        "last": "2022-01-15",
        "early": "2021-01-14",
        "late": "2022-01-16",
    }
    claims = [
        (claim_id, "P1", day(date), None, None, None)
        for claim_id, date in accidents.items()
    ]
    book_dir = extended(
        raw_claims=[*claims, ("stray", "p1", day("2021-06-01"), None, None, None)],
        raw_payments=[("Z1", "late", None, 70.0), ("Z2", "late", None, -20.0)],
    )
    assert_same_rows(
        stewardship.uncovered_claims(spark, book_dir).select(
            "claim_id", "finding", "paid_amount"
        ),
        [
            ("early", "before_inception", 0.0),
            ("late", "after_expiration", 50.0),
            ("stray", "unknown_policy", 0.0),
        ],
    )


def test_duplicate_claims_require_matching_report_date(spark, extended):
    first, second = build_worked_example()["raw_claims"][:2]
    book_dir = extended(
        raw_claims=[
            ("CL8", *first[1:]),
            ("CL9", *second[1:3], day("2021-12-02"), *second[4:]),
        ]
    )
    assert_same_rows(
        stewardship.duplicate_claims(spark, book_dir),
        [("CL8", "CL1", 2, *first[1:], 0.0)],
    )


def test_monthly_close_attributes_ultimate_movement_to_feeds_and_refitted_factors(
    spark, extended
):
    batch_month = day("2023-12-01")
    book_dir = extended(
        claim_feed=[
            (1, batch_month, "CL5", "P4", day("2023-10-01"), batch_month, "glass", 30)
        ],
        payment_feed=[
            (1, batch_month, "Z1", "CL3", batch_month, 100.0),
            (2, batch_month, "Z2", "CL5", batch_month, 50.0),
        ],
        reserve_feed=[(1, batch_month, "CL4", day("2023-12-02"), 370.0, 30.0)],
    )
    # The first factor rises from 2.5 to (2 + 1308 / 400) / 2, and the latest accident year's incurred from 300 to 454.
    assert_same_rows(
        movement.ultimate_movement(spark, book_dir).drop("batch_month"),
        [
            (2021, 1100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1100.0),
            (2022, 1320.0, 0.0, 0.0, 118.8, 0.0, 0.0, 1438.8),
            (2023, 825.0, 148.5, 0.0, 0.0, 275.0, 67.42, 1315.92),
        ],
    )


def test_second_close_rolls_ultimates_forward_and_moves_corrected_claim_to_new_accident_year(
    spark, extended
):
    first_month = day("2023-11-01")
    second_month = day("2023-12-01")
    book_dir = extended(
        payment_feed=[(1, first_month, "Z1", "CL2", first_month, 100.0)],
        claim_feed=[
            (
                1,
                second_month,
                "CL4",
                "P4",
                day("2022-11-02"),
                day("2023-11-09"),
                "glass",
                24,
            )
        ],
    )
    # The last factor rises from 1.1 to 1.208. Then 300 of incurred moves from 2023 (factor 2.5 * 1.208) to 2022.
    assert_same_rows(
        movement.ultimate_movement(spark, book_dir),
        [
            (first_month, 2021, 1100.0, 0.0, 0.0, 108.0, 0.0, 0.0, 1208.0),
            (first_month, 2022, 1320.0, 0.0, 0.0, 0.0, 0.0, 129.6, 1449.6),
            (first_month, 2023, 825.0, 0.0, 0.0, 0.0, 0.0, 81.0, 906.0),
            (second_month, 2021, 1208.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1208.0),
            (second_month, 2022, 1449.6, 0.0, 362.4, 0.0, 0.0, 0.0, 1812.0),
            (second_month, 2023, 906.0, 0.0, -906.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_reserve_runoff_includes_unreserved_subsequent_costs(spark, extended):
    # CL5 is first reserved a year after its accident, and CL1 is paid again after a December without a snapshot.
    book_dir = extended(
        raw_claims=[("CL5", "P2", day("2021-12-30"), day("2022-02-01"), "glass", 40)],
        raw_reserve_snapshot=[("CL5", day("2022-12-30"), 50.0, 5.0)],
        raw_payments=[("Y9", "CL1", day("2023-03-01"), 100.0)],
    )
    assert_same_rows(
        reserving.reserve_runoff_test(spark, book_dir),
        [
            (2021, 2021, 2022, 398.0, 630.0, 323.0, -555.0, -555 / 398, 55.0),
            (2021, 2021, 2023, 398.0, 846.0, 260.0, -708.0, -708 / 398, 0.0),
            (2021, 2022, 2023, 323.0, 216.0, 260.0, -153.0, -153 / 323, 108.0),
            (2022, 2022, 2023, 190.0, 540.0, 450.0, -800.0, -800 / 190, 0.0),
        ],
    )
