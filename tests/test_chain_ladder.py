"""Tests for the chain ladder method and its extensions on explicitly specified triangles."""

import pyarrow as pa
import pytest

from claimladder.models import reserve_risk
from claimladder.operators import chain_ladder, reserving
from tests.comparing import assert_same_rows

# The cumulative claims of Taylor and Ashe (1983), with the reserves and standard errors of Mack (1993).
TAYLOR_ASHE = [
    [
        357848,
        1124788,
        1735330,
        2218270,
        2745596,
        3319994,
        3466336,
        3606286,
        3833515,
        3901463,
    ],
    [352118, 1236139, 2170033, 3353322, 3799067, 4120063, 4647867, 4914039, 5339085],
    [290507, 1292306, 2218525, 3235179, 3985995, 4132918, 4628910, 4909315],
    [310608, 1418858, 2195047, 3757447, 4029929, 4381982, 4588268],
    [443160, 1136350, 2128333, 2897821, 3402672, 3873311],
    [396132, 1333217, 2180715, 2985752, 3691712],
    [440832, 1288463, 2419861, 3483130],
    [359480, 1421128, 2864498],
    [376686, 1363294],
    [344014],
]
RESERVES = [
    0,
    94634,
    469511,
    709638,
    984889,
    1419459,
    2177641,
    3920301,
    4278972,
    4625811,
]
STANDARD_ERRORS = [
    0,
    75535,
    121699,
    133549,
    261406,
    411010,
    558317,
    875328,
    971258,
    1363155,
]
TOTAL_STANDARD_ERROR = 2447095


def create_triangle(spark, rows):
    """Build a fully paid triangle from one row of amounts per accident year, omitting cells that are None."""
    cells = [
        {"accident_year": year, "dev_year": age, "incurred_amount": float(amount)}
        for year, amounts in enumerate(rows, start=2001)
        for age, amount in enumerate(amounts, start=1)
        if amount is not None
    ]
    return chain_ladder.repartition_by_segment(
        spark.createDataFrame(pa.Table.from_pylist(cells))
    ).selectExpr(
        "int(accident_year)",
        "int(accident_year + dev_year - 1) AS valuation_year",
        "int(dev_year)",
        "incurred_amount AS paid_to_date",
        "0D AS reserve_amount",
        "incurred_amount",
    )


def test_cumulative_ldf_from_first_age_and_to_ultimate(spark):
    factors = chain_ladder.average_ldf(
        chain_ladder.link_pairs(create_triangle(spark, [[1, 2, 6, 30]]))
    )
    results = [
        chain_ladder.cumulative_ldf(factors),
        chain_ladder.cumulative_ldf_to_ultimate(factors),
    ]
    assert [[row.cumulative_ldf for row in sorted(df.collect())] for df in results] == [
        [2, 6, 30],
        [30, 15, 5],
    ]


@pytest.mark.parametrize("middle", [None, 0, -5])
def test_link_pairs_do_not_span_missing_or_non_positive_cells(spark, middle):
    pairs = chain_ladder.link_pairs(create_triangle(spark, [[10, middle, 30, 15]]))
    assert_same_rows(pairs, [(2001, 3, 4, 30.0, 15.0, 0.5)])


def test_age_without_ldf_is_not_developed_even_if_adjacent_ages_have_one(spark):
    triangle = create_triangle(spark, [[10, 0, 30, 60], [10, 0, 5], [10, 30], [10]])
    ultimates = chain_ladder.ultimate_loss(
        triangle, chain_ladder.mean_factors(triangle)
    )
    assert [row.cumulative_ldf for row in sorted(ultimates.collect())] == [1, 2, 1, 6]


def test_latest_diagonal_uses_global_max_valuation_year(spark):
    diagonal = chain_ladder.latest_diagonal(create_triangle(spark, [[1, 2], [3, 4]]))
    assert [row.incurred_amount for row in diagonal.collect()] == [4]


def test_mack_reproduces_the_published_example(spark):
    rows = sorted(
        reserving.mack_standard_error(create_triangle(spark, TAYLOR_ASHE)).collect()
    )
    assert [row.ultimate_loss - row.latest_incurred for row in rows] == pytest.approx(
        RESERVES, abs=1
    )
    assert [row.standard_error for row in rows] == pytest.approx(STANDARD_ERRORS, abs=1)


def test_extrapolates_variances_over_consecutive_single_pair_steps(spark):
    pairs = chain_ladder.link_pairs(
        create_triangle(spark, [[100, 200, 220, 230, 235], [100, 300, 360]])
    )
    first, second, *extrapolated = (
        row.variance for row in sorted(reserving.step_variances(pairs).collect())
    )
    assert extrapolated == pytest.approx([second**2 / first, second**3 / first**2])


def test_simulated_reserves_match_mack_mean_and_standard_error(spark):
    triangle = create_triangle(spark, TAYLOR_ASHE)
    simulated = reserve_risk.simulate_payments(
        triangle, reserve_risk.fit_mack_parameters(triangle, 2001), 10_000
    )
    total, *years = reserve_risk.summarise(simulated).orderBy("accident_year").collect()
    for row, mean, error in zip(
        [total, *years],
        [sum(RESERVES), *RESERVES],
        [TOTAL_STANDARD_ERROR, *STANDARD_ERRORS],
    ):
        assert row.mean_future_paid == pytest.approx(mean, abs=0.04 * error)
        assert row.std_future_paid == pytest.approx(error, rel=0.04)
        assert row.parameter_std**2 + row.process_std**2 == pytest.approx(
            row.std_future_paid**2, rel=0.04
        )
        assert row.p50 <= row.p75 <= row.p90 <= row.p95 <= row.p99 <= row.p995
    assert total.p995 > total.mean_future_paid + 2.576 * total.std_future_paid


def test_outstanding_reserves_at_oldest_age_become_tail_payments(spark):
    triangle = create_triangle(spark, [[100, 200], [100]]).selectExpr(
        "* EXCEPT (reserve_amount, incurred_amount)",
        "20D AS reserve_amount",
        "paid_to_date + 20 AS incurred_amount",
    )
    simulated = reserve_risk.simulate_payments(
        triangle, reserve_risk.fit_mack_parameters(triangle, 2001), 1
    )
    assert_same_rows(
        simulated.select("accident_year", "future_paid"), [(2001, 20.0), (2002, 120.0)]
    )


def test_backtest_does_not_leak_future_data(spark):
    full_triangle = create_triangle(spark, TAYLOR_ASHE)
    forecasts = [
        reserving.backtest(triangle)
        .filter("valuation_year <= 2006")
        .drop("actual_next", "actual_to_expected")
        for triangle in (full_triangle, full_triangle.filter("valuation_year <= 2006"))
    ]
    assert_same_rows(*forecasts)


@pytest.mark.parametrize(
    ("amounts", "tail"),
    [([64, 96, 120, 135], 1.1303021), ([10, 11, 22], 1), ([10, 20], 1)],
)
def test_tail_factor_requires_negative_fitted_slope(spark, amounts, tail):
    assert reserving.tail_ultimates(
        create_triangle(spark, [amounts])
    ).first().tail_factor == pytest.approx(tail)


def test_small_segment_with_extreme_factors_does_not_overflow(spark):
    triangle = create_triangle(
        spark, [[None, 0.01, 1e8], [0.01, 1e8], [100]]
    ).selectExpr("*", "string(NULL) AS region")
    assert max(
        row.ibnr for row in reserving.segment_ultimates(triangle, ["region"]).collect()
    ) == pytest.approx(1e22)
