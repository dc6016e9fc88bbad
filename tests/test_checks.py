"""Tests that each data quality check detects injected violations and passes valid rows."""

import pytest

from claimladder.jobs.quality import run_checks
from claimladder.operators import checks, grading, rules
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql(
        """FROM VALUES (1, 'a', 1, DATE '2024-01-01', DATE '2024-01-02'),
                       (2, 'a', 0, DATE '2024-01-02', DATE '2024-01-02'),
                       (3, 'A', -1, DATE '2024-01-03', DATE '2024-01-02'),
                       (4, NULL, NULL, NULL, DATE '2024-01-02'),
                       (5, NULL, NULL, NULL, NULL) AS t (id, kind, amount, began, ended)"""
    )


def test_row_checks_return_violating_rows(rows):
    def collect_ids(violations):
        return sorted(row.id for row in violations.collect())

    assert collect_ids(checks.check_not_null(rows, "id", "ended")) == [5]
    assert collect_ids(checks.check_non_negative(rows, "amount")) == [3]
    assert collect_ids(checks.check_date_order(rows, "began", "ended")) == [3]
    assert collect_ids(
        checks.check_date_order(rows, "began", "ended", allow_equal=False)
    ) == [2, 3]
    assert collect_ids(checks.check_expression(rows, "amount = 1 OR kind = 'A'")) == [2]


def test_nulls_count_as_duplicates_only_in_composite_keys(rows):
    assert_same_rows(checks.check_unique(rows, "kind"), [("a", 2)])
    assert_same_rows(
        checks.check_unique_combination(rows, ["kind", "amount"]), [(None, None, 2)]
    )


def test_accepted_values_and_relationship_checks_are_case_sensitive(spark, rows):
    parent_df = spark.sql("FROM VALUES ('A'), ('A'), (NULL) AS t (name)")
    assert_same_rows(checks.check_accepted_values(rows, "kind", ["a"]), [("A", 1)])
    assert_same_rows(
        checks.check_relationship(rows, "kind", parent_df, "name"), [("a", 2)]
    )


def test_failure_counts_match_with_and_without_shared_scan(spark, rows):
    relations = {
        "rows": rows,
        "parents": spark.sql("FROM VALUES ('A'), ('A') AS t (kind)"),
    }
    check_specs = [
        grading.unique("kind"),
        grading.relationship("kind", "parents"),
        grading.grain("amount", "began"),
    ]
    check_specs += grading.not_null("kind")
    for ordered_specs in (check_specs, check_specs[::-1]):
        results_df = grading.grade({"rows": ordered_specs}, relations).select(
            "check_name", "n_failures"
        )
        assert_same_rows(
            results_df,
            [("unique", 1), ("relationship", 2), ("grain", 1), ("not_null", 2)],
        )


@pytest.mark.parametrize("is_series", [False, True])
def test_time_series_duplicates_are_counted_per_date(spark, is_series):
    days = (
        ["'2024-01-01'"] * 3
        + ["'2024-02-01'", "NULL"] * 2
        + ["'2024-01-02'", "'2023-01-01'", "'2024-12-01'"]
    )
    series = spark.range(2).selectExpr(
        "id", f"explode(array({', '.join(f'date({day})' for day in days)})) AS day"
    )
    results_df = grading.grade(
        {"series": [grading.grain("id", "day", is_series=is_series)]},
        {"series": series},
    )
    assert results_df.first().n_failures == 6


@pytest.mark.parametrize(
    ("severity", "outcome"),
    [(grading.WARN, (2, 0, 1, True)), (grading.ERROR, (2, 1, 0, False))],
)
def test_only_error_severity_fails_suite(spark, rows, severity, outcome):
    suite = {"own": {"rows": grading.non_negative("id", "amount", severity=severity)}}
    assert (
        tuple(grading.verdict(run_checks(spark, {"rows": rows}, suite)).first())
        == outcome
    )


def test_suite_has_expected_check_counts():
    layers = [
        [check for check_specs in relations.values() for check in check_specs]
        for relations in rules.SUITE.values()
    ]
    assert [len(layer) for layer in layers] == [19, 63, 40, 24]
    assert (
        sum(check.severity == grading.WARN for layer in layers for check in layer) == 8
    )
