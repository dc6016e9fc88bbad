"""Test the impact of correcting mistyped claim IDs against hand-calculated values and a corrected book."""

from collections.abc import Mapping

import pytest

from claimladder.jobs.marts import chain_ladder_ultimate
from claimladder.plans.stewardship import orphan_repair_effect
from tests.books import Tables, day, list_months, write_book
from tests.comparing import assert_matches_definition, assert_same_rows


def build_book_with_typos(corrections: Mapping[str, str]) -> Tables:
    """Build a book with synthetic claim ID typos and apply `corrections` to them.

    CL20 is ambiguous (same edit distance to CL201 and CL202), and XX has no close match.
    """
    accident_dates = {
        "CL100": "2021-03-10",
        "CL201": "2022-05-01",
        "CL202": "2022-06-01",
    }
    payments = [
        ("CL100", "2021-06-01", 100.0),
        ("CL100", "2022-06-01", 100.0),
        ("CL201", "2022-07-01", 200.0),
        ("cl100 ", "2021-07-01", 25.0),
        ("CL1000", "2021-01-05", 999.0),
        *((claim_id, "2022-08-01", 999.0) for claim_id in ("CL20", "XX", None)),
    ]
    reserves = [
        ("CL10", "2022-12-10", 90.0, 10.0),
        ("cl100 ", "2022-11-10", 999.0, 0.0),
    ]
    return {
        "raw_calendar": [
            (month, 0, 0, 0, {2021: 1.0, 2022: 1.5}[month.year], 0)
            for month in list_months(2021, 2022)
        ],
        "raw_claims": [
            (claim_id, "P1", day(date), day(date), "glass", 40)
            for claim_id, date in accident_dates.items()
        ],
        "raw_payments": [
            (f"P{number}", corrections.get(claim_id, claim_id), day(date), amount)
            for number, (claim_id, date, amount) in enumerate(payments)
        ],
        "raw_reserve_snapshot": [
            (corrections.get(claim_id, claim_id), day(date), *amounts)
            for claim_id, date, *amounts in reserves
        ],
    }


@pytest.fixture(scope="module")
def effect(large_spark, tmp_path_factory):
    book_dir = write_book(
        tmp_path_factory.mktemp("mistyped"), build_book_with_typos({})
    )
    return orphan_repair_effect(large_spark, book_dir).collect()


def test_repairs_affect_own_accident_year_and_later_year_via_development_factors(
    effect,
):
    # Accident year 2021 develops from 100 to 250 as booked, from 125 to 275 after normalising case and whitespace,
    # and from 125 to 375 with all repairs applied.
    assert_same_rows(
        effect,
        [
            (0, 2021, 275.0, 0.0, 275.0, 25.0, 0.0, 25.0),
            (0, 2022, 300.0, 0.0, 660.0, 0.0, 0.0, -90.0),
            (1, 2021, 275.0, 100.0, 375.0, 25.0, 100.0, 125.0),
            (1, 2022, 300.0, 0.0, 900.0, 0.0, 0.0, 150.0),
        ],
    )


def test_forecast_ultimates_match_corrected_book(spark, effect, tmp_path):
    book_dir = write_book(
        tmp_path,
        build_book_with_typos(dict.fromkeys(["cl100 ", "CL10", "CL1000"], "CL100")),
    )
    forecast = [
        (row.accident_year, row.ultimate_loss)
        for row in effect
        if row.max_distance == 1
    ]
    assert_same_rows(
        chain_ladder_ultimate(spark, book_dir).select("accident_year", "ultimate_loss"),
        forecast,
    )


def test_orphan_repair_effect_handles_nulls_and_duplicates(spark, odd):
    assert_matches_definition(
        orphan_repair_effect(spark, odd), "orphan_repair_effect", odd
    )
