"""Test estimates and fitted models against row-level brute-force calculations and holdout data."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from claimladder.cli import get_entry_points
from claimladder.models import (
    bootstrap,
    cash_flows,
    claim_development,
    credibility,
    frequency,
    learning_curve,
    reopening,
    reserve_risk,
    severity,
)
from claimladder.plans import portfolio
from claimladder.sources.schemas import CALENDAR_FLAGS, LOSS_TYPES, REGIONS, SCHEMAS
from tests.books import build_edge_case_book, write_table
from tests.comparing import assert_same_rows, connect_duckdb
from tests.definitions import definition, has_definition

ESTIMATED_ENTRY_POINTS = {
    name: function
    for name, function in get_entry_points().items()
    if not has_definition(name)
}


def query(book_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(book_dir) as connection:
        return connection.sql(sql).df()


def query_claim_values(book_dir: str) -> pd.DataFrame:
    return query(
        book_dir,
        f"SELECT * FROM ({definition('claim_year_values')}) JOIN raw_claims USING (claim_id)",
    )


def copy_book_with_overrides(source_dir: str, target_dir, **overrides: str) -> str:
    """Copy a book, replacing each table named in `overrides` with the result of its SQL query."""
    with connect_duckdb(source_dir) as connection:
        for name in SCHEMAS:
            connection.sql(overrides.get(name, f"FROM {name}")).write_parquet(
                f"{target_dir}/{name}.parquet"
            )
    return str(target_dir)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rearranged(tmp_path_factory) -> str:
    """Write the edge-case book with its rows reversed and split across several files, and return its path."""
    root = tmp_path_factory.mktemp("rearranged")
    for name, rows in build_edge_case_book(seed=1).items():
        for part in range(3):
            write_table(
                root / f"{name}.parquet" / f"{part}.parquet", name, rows[::-1][part::3]
            )
    return str(root)


@pytest.mark.parametrize("name", ESTIMATED_ENTRY_POINTS)
def test_estimates_are_independent_of_row_order_and_partitioning(
    spark, large_spark, awkward, rearranged, name
):
    rows = ESTIMATED_ENTRY_POINTS[name](spark, awkward).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert_same_rows(ESTIMATED_ENTRY_POINTS[name](large_spark, rearranged), rows)


@pytest.mark.parametrize(
    "name", [name for name in ESTIMATED_ENTRY_POINTS if name != "data_dictionary"]
)
def test_empty_book_produces_no_estimates(spark, empty, name):
    expected = (
        [(term, 0, 0, None) for term in frequency.TERMS]
        if name == "frequency_glm"
        else []
    )
    assert_same_rows(ESTIMATED_ENTRY_POINTS[name](spark, empty), expected)


def test_severity_quantiles_are_within_rank_tolerance(spark, folder):
    values = query_claim_values(folder).query(
        "incurred > 0 and valuation_year == valuation_year.max()"
    )
    groups = dict(
        iter(
            values.fillna({"loss_type": "?"})
            .groupby(["accident_year", "loss_type"])
            .incurred
        )
    )
    for row in portfolio.severity_quantiles(spark, folder).fillna("?").collect():
        amounts = groups.pop(row[:2])
        assert (row.n_claims, row.max_incurred) == (len(amounts), amounts.max())
        for probability, quantile in zip((0.5, 0.9, 0.99), row[4:]):
            assert quantile in set(amounts)
            assert (
                (amounts < quantile).mean() - 0.001
                <= probability
                <= (amounts <= quantile).mean() + 0.001
            )
    assert not groups


def test_approx_distinct_claim_counts_are_within_tolerance(spark, folder):
    claim_ids_by_period = defaultdict(list)
    with connect_duckdb(folder) as connection:
        for claim_id, day, case_reserve, _ in connection.sql(
            "FROM raw_reserve_snapshot"
        ).fetchall():
            if claim_id is not None and day and (case_reserve or 0) > 0:
                for period in (
                    ("month", day.replace(day=1)),
                    ("year", day.replace(month=1, day=1)),
                    ("all", None),
                ):
                    claim_ids_by_period[period].append(claim_id)
    for row in portfolio.distinct_reserved_claims(spark, folder).collect():
        claim_ids = claim_ids_by_period.pop(row[:2])
        assert row.n_snapshots == len(claim_ids)
        assert row.approx_claims == pytest.approx(len(set(claim_ids)), rel=0.03, abs=1)
    assert not claim_ids_by_period


def test_frequency_glm_fitted_counts_match_observed_for_each_term(
    spark, folder, tmp_path
):
    # Add synthetic claims because the edge-case book has too few for a finite estimate.
    augmented_claims_sql = """FROM raw_claims UNION ALL BY NAME
                     SELECT 'X' || row_number() OVER () AS claim_id, policy_number, date_month + 3 AS accident_date
                     FROM raw_exposure WHERE hash(policy_number, date_month) % 3 = 0"""
    folder = copy_book_with_overrides(folder, tmp_path, raw_claims=augmented_claims_sql)
    observations = query(
        folder,
        f"""SELECT *, (SELECT count(*) FROM raw_claims c WHERE c.policy_number = e.policy_number
                       AND date_trunc('month', accident_date) = e.date_month) AS n
            FROM (SELECT policy_number, date_trunc('month', date_month) AS date_month, sum(earned_exposure) AS exposure
                  FROM raw_exposure WHERE earned_exposure > 0 GROUP BY ALL) e
            JOIN raw_policy USING (policy_number) JOIN raw_calendar USING (date_month) WHERE region IN {REGIONS}""",
    )
    term_masks = {"base": observations.n >= 0} | {
        name: observations.region == name for name in REGIONS[1:]
    }
    term_masks |= {flag: observations[flag] != 0 for flag in CALENDAR_FLAGS}
    terms = frequency.frequency_glm(spark, folder).collect()
    fitted = observations.exposure * math.prod(
        np.where(term_masks[row.term], row.relativity, 1) for row in terms
    )
    assert {row.term for row in terms} == set(term_masks)
    for row in terms:
        mask = term_masks[row.term]
        assert (row.n_observations, row.n_claims) == (
            mask.sum(),
            observations.n[mask].sum(),
        )
        assert fitted[mask].sum() == pytest.approx(row.n_claims, rel=1e-9, abs=1e-6)


def test_severity_model_matches_claim_level_least_squares(spark, folder):
    claims = query(
        folder,
        f"""SELECT loss_type, 1 AS one, claimant_age - 45 AS age, (is_weather_event <> 0)::INT AS weather,
                   (SELECT sum(payment_amount::DECIMAL(24, 2)) FROM raw_payments p
                    WHERE p.claim_id = c.claim_id) AS cost
            FROM raw_claims c
            JOIN ({definition("stream_claim_status")}) USING (claim_id)
            JOIN raw_calendar ON date_month = date_trunc('month', accident_date)
            WHERE status = 'closed' AND claimant_age BETWEEN 16 AND 100 AND loss_type IN {LOSS_TYPES}""",
    )
    expected = []
    for loss_type, rows in claims[claims.cost > 0].groupby("loss_type"):
        coefs, residual, rank, _ = np.linalg.lstsq(
            rows[["one", "age", "weather"]], np.log(rows.cost)
        )
        estimates = (
            [*coefs, math.sqrt(residual[0] / (len(rows) - 3))]
            if rank == 3 and len(rows) > 3
            else [None] * 4
        )
        expected.append((loss_type, len(rows), *estimates))
    assert_same_rows(severity.severity_model(spark, folder), expected)


def test_severity_estimates_are_null_when_age_and_weather_are_collinear(spark):
    costs_df = spark.range(6).selectExpr(
        "'glass' AS loss_type",
        "id < 3 AS weather",
        "int(id < 3) AS age",
        "ln(id + 1) AS log_cost",
    )
    assert_same_rows(
        severity.fit_severity(costs_df), [("glass", 6, None, None, None, None)]
    )


def test_credibility_shape_maximises_likelihood(spark, folder):
    holders = query(
        folder,
        """SELECT policy_holder_id, sum(earned_exposure) AS exposure,
                  (SELECT count(*) FROM raw_claims JOIN raw_policy o USING (policy_number)
                   WHERE o.policy_holder_id = p.policy_holder_id) AS n
           FROM raw_policy p JOIN raw_exposure USING (policy_number)
           WHERE earned_exposure > 0 AND policy_holder_id IS NOT NULL GROUP BY policy_holder_id""",
    )
    holders["expected"] = holders.exposure * holders.n.sum() / holders.exposure.sum()

    def log_likelihood(a: float) -> float:
        return math.fsum(
            math.lgamma(n + a)
            - math.lgamma(a)
            + a * math.log(a / (a + e))
            + n * math.log(e / (a + e))
            for n, e in zip(holders.n, holders.expected)
        )

    ratings = credibility.experience_rating(spark, folder).collect()
    shape = ratings[0].shape
    candidate_shapes = np.clip(
        [shape * 0.9999, shape * 1.0001, *np.geomspace(0.01, 1000, 200)], 0.01, 1000
    )
    assert log_likelihood(shape) >= max(map(log_likelihood, candidate_shapes))
    holders = holders.assign(
        shape=shape, modifier=(shape + holders.n) / (shape + holders.expected)
    )
    assert_same_rows(ratings, holders.itertuples(index=False))


@pytest.mark.parametrize(
    ("counts", "shape"), [("2", 1000), ("IF(id = 0, 2000, 0)", 0.01)]
)
def test_credibility_shape_is_clamped_to_bounds(spark, counts, shape):
    holders_df = spark.range(1000).selectExpr(
        f"{counts} AS n_claims", "2D AS expected_claims"
    )
    assert credibility.fit_shape(holders_df) == shape


def test_learning_curve_fit_is_no_worse_than_grid_search(spark, folder):
    points = query(
        folder,
        f"""WITH used AS (
                SELECT claim_id, loss_type, date_diff('month', accident_date, valuation_date) AS m, held,
                       (SELECT coalesce(sum(payment_amount::DECIMAL(24, 2)), 0) FROM raw_payments p
                        WHERE p.claim_id = s.claim_id AND payment_date <= valuation_date) AS paid
                FROM (SELECT *, case_reserve_amount AS held FROM raw_reserve_snapshot
                      QUALIFY count(*) OVER (PARTITION BY claim_id, date_trunc('month', valuation_date)) = 1) s
                JOIN raw_claims USING (claim_id)
                WHERE held IS NOT NULL AND m >= 0 AND loss_type IN {LOSS_TYPES})
            SELECT loss_type, m, count(*) AS n, sum(held + paid) / sum(cost) AS y
            FROM used JOIN (SELECT claim_id, arg_max(paid, m) AS cost FROM used GROUP BY ALL
                            HAVING arg_max(held, m) = 0 AND cost > 0) USING (claim_id)
            GROUP BY ALL""",
    )
    curves = {
        loss_type: rows
        for loss_type, rows in points.groupby("loss_type")
        if len(rows) >= 3
    }
    for fit in learning_curve.reserve_curve_fit(spark, folder).collect():
        m, n, y = curves.pop(fit.loss_type)[["m", "n", "y"]].to_numpy().T
        shares, taus = np.meshgrid(
            [fit.initial_share, *np.linspace(0, 1, 201)],
            [fit.tau, *np.geomspace(1, 120, 300)],
        )
        errors = (
            y - 1 + (1 - shares[..., None]) * np.exp(-m / taus[..., None])
        ) ** 2 @ n
        assert (
            0 <= fit.initial_share <= 1
            and 1 <= fit.tau <= 120
            and fit.n_observations == n.sum()
        )
        assert fit.squared_error == pytest.approx(errors[0, 0]) == errors.min()
    assert not curves


def test_bootstrap_matches_in_memory_resampling(spark, sample):
    values = query_claim_values(sample).pivot(
        index=["accident_year", "claim_id"], columns="dev_year", values="incurred"
    )
    rng = np.random.default_rng(0)
    triangles = np.stack(
        [
            rng.poisson(1, (10_000, len(rows))) @ rows.to_numpy()
            for _, rows in values.groupby("accident_year")
        ],
        1,
    )
    positive_cells = np.ma.masked_less_equal(np.nan_to_num(triangles), 0)
    ldf = (positive_cells[..., 1:] / positive_cells[..., :-1]).mean(axis=1)
    baseline = query(sample, definition("chain_ladder_ultimate")).sort_values(
        "accident_year"
    )
    rows = sorted(bootstrap.bootstrap_ultimates(spark, sample).collect())
    assert [row[:3] for row in rows] == [
        (*year, 500) for year in zip(baseline.accident_year, baseline.ultimate_loss)
    ]
    for year_index, (row, age) in enumerate(zip(rows, baseline.dev_year)):
        future_ldf = ldf[:, age - 1 :]
        factor = np.where(
            np.ma.getmaskarray(future_ldf)[:, :1].all(axis=1),
            1,
            future_ldf.filled(1).prod(axis=1),
        )
        ultimates = triangles[:, year_index, age - 1] * factor
        stddev = ultimates.std()
        assert (row.mean_ultimate, row.std_ultimate) == pytest.approx(
            (ultimates.mean(), stddev), abs=0.2 * stddev
        )
        assert (row.p05, row.p95) == pytest.approx(
            np.quantile(ultimates, [0.05, 0.95]), abs=0.5 * stddev
        )


def test_simulated_accident_years_sum_to_total_with_diversification_benefit(
    spark, sample
):
    total, *years = (
        reserve_risk.stochastic_reserve_distribution(spark, sample)
        .orderBy("accident_year")
        .collect()
    )
    assert total.mean_future_paid == pytest.approx(
        sum(row.mean_future_paid for row in years), abs=0.1
    )
    assert (
        max(row.std_future_paid for row in years)
        < total.std_future_paid
        < sum(row.std_future_paid for row in years)
    )
    assert 0.5 < total.mean_future_paid / total.booked_reserve < 3


def test_development_model_splits_and_incurred_values_match_triangle(spark, folder):
    values = query_claim_values(folder).pivot(
        index=["claim_id", "accident_year"], columns="dev_year", values="incurred"
    )
    expected = [
        (
            (claim_id, year, "score", first_incurred, None)
            if math.isnan(actual_incurred)
            else (
                claim_id,
                year,
                "train" if year <= 2021 else "test",
                first_incurred,
                actual_incurred,
            )
        )
        for (claim_id, year), first_incurred, actual_incurred in values[values[1] > 0][
            [1, 3]
        ].itertuples()
    ]
    rows = claim_development.claim_development_model(spark, folder).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(row.predicted_incurred >= 0 for row in rows)


def test_development_model_outperforms_first_incurred_baseline(spark, larger_sample):
    holdout_df = claim_development.claim_development_model(spark, larger_sample).where(
        "data_split = 'test'"
    )
    mae_exprs = [
        f"avg(abs(actual_incurred - {column}))"
        for column in ("predicted_incurred", "first_incurred")
    ]
    model_mae, baseline_mae = holdout_df.selectExpr(*mae_exprs).first()
    assert model_mae < 0.85 * baseline_mae


def test_reopen_labels_are_based_on_first_closure(spark, folder):
    with connect_duckdb(folder) as connection:
        expected = connection.sql(
            """SELECT *, if(closed_at < '2023-01-01', 'train', if(closed_at < '2025-07-01', 'test', 'score')) AS split,
                      if(split = 'score', NULL, EXISTS (
                          FROM raw_transactions t WHERE t.claim_id = c.claim_id AND event_type = 'reopened'
                          AND event_timestamp > closed_at AND event_timestamp <= closed_at + INTERVAL 180 DAY))
               FROM (SELECT claim_id, min(event_timestamp) AS closed_at FROM raw_transactions
                     JOIN raw_claims USING (claim_id) WHERE event_type = 'closed' GROUP BY ALL) c
               WHERE closed_at IS NOT NULL"""
        ).fetchall()
    rows = reopening.reopen_model(spark, folder).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)


def test_reopen_model_auc_exceeds_threshold(spark, larger_sample):
    rows = (
        reopening.reopen_model(spark, larger_sample)
        .where("data_split = 'test'")
        .collect()
    )
    positives, negatives = (
        np.array([row.probability for row in rows if row.reopened is label])
        for label in (True, False)
    )
    area_under_curve = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert area_under_curve > 0.7


def test_predictions_have_no_future_data_leakage(spark, sample, tmp_path):
    first_year_sql = """SELECT t.* FROM {} t JOIN raw_claims USING (claim_id)
                         WHERE year(accident_date) <= 2021 OR year({}) <= year(accident_date)"""
    censored_dir = copy_book_with_overrides(
        sample,
        tmp_path,
        raw_payments=first_year_sql.format("raw_payments", "payment_date"),
        raw_reserve_snapshot=first_year_sql.format(
            "raw_reserve_snapshot", "valuation_date"
        ),
        raw_transactions="""SELECT * EXCLUDE (closed_at) FROM (
                                SELECT *, min(event_timestamp) FILTER (event_type = 'closed')
                                          OVER (PARTITION BY claim_id) AS closed_at FROM raw_transactions)
                            WHERE closed_at < '2023-01-01' OR event_timestamp <= closed_at""",
    )
    for model in (claim_development.claim_development_model, reopening.reopen_model):
        assert_same_rows(
            *(
                [(row[0], row[-1]) for row in model(spark, path).collect()]
                for path in (sample, censored_dir)
            )
        )


def test_projected_cash_flows_approximate_actual_payments(spark, larger_sample):
    projected = cash_flows.open_claim_cash_flows(
        spark, larger_sample, valuation_year=2022
    ).toPandas()
    paid = (
        query_claim_values(larger_sample)
        .query("claim_id in @projected.claim_id")
        .groupby("valuation_year")
        .paid.sum()
    )
    expected = projected.groupby("payment_year").expected_payment.sum()
    assert expected[2023] == pytest.approx(paid[2023] - paid[2022], rel=0.15)
    assert expected.loc[:2025].sum() == pytest.approx(paid[2025] - paid[2022], rel=0.15)
    assert expected.iloc[-2] < 0.001 * expected.sum()
    assert projected.query("is_remainder").expected_payment.sum() == pytest.approx(
        expected.iloc[-1]
    )


def test_projected_total_per_claim_is_independent_of_horizon(spark, odd):
    short, long = (
        cash_flows.open_claim_cash_flows(spark, odd, horizon_years=years).toPandas()
        for years in (2, 600)
    )
    totals = [
        projected.groupby("claim_id").expected_payment.sum().to_dict()
        for projected in (short, long)
    ]
    assert totals[0] == pytest.approx(totals[1], rel=1e-9)
    assert long.runs_off.all()
    assert (
        long.query("is_remainder").expected_payment.sum()
        < 1e-4 * long.expected_payment.sum()
    )


def test_markov_chain_without_runoff_is_flagged_and_logged(spark, caplog):
    count_exprs = [
        f"{1000 * (state == 'reserved')} AS n_to_{state}" for state in cash_flows.STATES
    ]
    transitions_df = spark.sql(
        "FROM VALUES ('bodily', 11D), ('glass', 2D) AS t (loss_class, growth)"
    ).selectExpr(
        *(
            "loss_class",
            "1 AS age",
            "'reserved' AS state",
            "1000 AS n_claims",
            *count_exprs,
        ),
        *("1E6 AS reserve", "growth * 1E5 AS next_reserve", "4E5 AS next_paid"),
    )
    remainders_df = cash_flows.build_payment_patterns(
        transitions_df, horizon_years=0, mature_age=1
    ).where("state = 'reserved'")
    actual = {
        row.loss_class: (row.runs_off, row.paid_per_reserve)
        for row in remainders_df.collect()
    }
    assert (actual["bodily"], actual["glass"]) == (
        (False, None),
        (True, pytest.approx(0.4 / 0.8, rel=0.01)),
    )
    assert "bodily claims do not run off" in caplog.text


def test_development_model_fits_large_factors_and_shrinks_sparse_segments_to_portfolio(
    spark,
):
    features = (
        "IF(id < 100, 5, 0) AS reserve_band",
        "1 AS accident_quarter",
        "'glass' AS loss_class",
    )
    claims_df = spark.range(103).selectExpr(
        "100D AS first_incurred", "5000D AS actual_incurred", *features
    )
    predictions = claim_development.predict(
        claims_df, claim_development.fit_factors(claims_df)
    ).collect()
    assert [row.predicted_incurred for row in predictions] == pytest.approx(
        [5000] * 103, rel=1e-3
    )


def test_every_open_claim_is_projected(spark, folder):
    open_claims = query(
        folder,
        f"""SELECT claim_id FROM ({definition("closing_claim_values")}) v
            WHERE reserve > 0 OR 'closed' <> (
                SELECT last(event_type ORDER BY event_timestamp, step) FROM ({definition("status_events")}) e
                WHERE e.claim_id = v.claim_id AND year(event_timestamp) <= valuation_year)""",
    )
    projected = cash_flows.open_claim_cash_flows(spark, folder).toPandas()
    for is_remainder, n_rows in [(False, cash_flows.HORIZON_YEARS), (True, 1)]:
        rows = projected[projected.is_remainder == is_remainder]
        assert rows.claim_id.value_counts().to_dict() == dict.fromkeys(
            open_claims.claim_id, n_rows
        )
    assert projected.probability_open.between(0, 1).all()


@pytest.mark.parametrize(
    ("cells", "relativities"),
    [
        (
            "('North', false, 2L), ('South', false, 6L), ('East', false, 0L)",
            [0.2, 3, 0, 1, 1, 1, 1, 1],
        ),
        ("('North', false, 0L), ('North', true, 5L)", [None] * 8),
    ],
    ids=["a term without claims", "no finite estimate"],
)
def test_frequency_relativity_edge_cases(spark, cells, relativities):
    cells_df = spark.sql(
        f"FROM VALUES {cells} AS t (region, travel_boom, n_claims)"
    ).selectExpr(
        "*",
        "10D AS exposure",
        "1L AS n_observations",
        *(f"false AS {flag}" for flag in CALENDAR_FLAGS[:3]),
    )
    assert [
        row.relativity for row in frequency.fit_frequency(cells_df).collect()
    ] == pytest.approx(relativities)
