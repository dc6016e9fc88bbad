"""Declare data quality checks on named relations, count their failures and grade them as pass, warn or error."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions import sum_columns
from claimladder.operators import checks
from claimladder.operators.joins import union_by_name

PASS, WARN, ERROR = "pass", "warn", "error"

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts one failure per row where the SQL condition is false."""

    condition: str


@dataclass(frozen=True)
class UniqueKeyCheck(Check):
    """Counts one failure per duplicate key. Nulls are ignored for single-column keys.

    `is_series` hints that the last key column is a monthly date series. It affects performance, not the result.
    """

    key: tuple[str, ...]
    is_series: bool = False


@dataclass(frozen=True)
class AcceptedValuesCheck(Check):
    """Counts one failure per distinct value that is not in the accepted list."""

    values: tuple


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Counts one failure per row whose value is missing from the same column of the parent relation."""

    parent: str


def not_null(*columns: str) -> list[Check]:
    return [
        RowCheck("not_null", column, f"`{column}` IS NOT NULL") for column in columns
    ]


def non_negative(*columns: str, severity: str = ERROR) -> list[Check]:
    return [
        RowCheck("non_negative", column, f"`{column}` >= 0", severity=severity)
        for column in columns
    ]


def unique(column: str) -> Check:
    return UniqueKeyCheck("unique", column, (column,))


def grain(*columns: str, is_series: bool = False) -> Check:
    return UniqueKeyCheck("grain", "*", columns, is_series)


def accepted_values(column: str, values: Sequence) -> Check:
    return AcceptedValuesCheck("accepted_values", column, tuple(values))


def relationship(column: str, parent: str) -> Check:
    return ForeignKeyCheck("relationship", column, parent)


def _count_check_failures(
    df: DataFrame, index: int, check: Check, relations: Relations
) -> DataFrame:
    count_expr = "count(*)"
    match check:
        case UniqueKeyCheck(key=[column]):
            violations = checks.check_unique(df, column)
        case UniqueKeyCheck():
            violations = checks.check_unique_combination(df, check.key)
        case AcceptedValuesCheck():
            violations = checks.check_accepted_values(df, check.column, check.values)
        case ForeignKeyCheck():
            violations = checks.check_relationship(
                df, check.column, relations[check.parent]
            )
            count_expr = "nvl(sum(n_rows), 0)"
        case _:
            raise TypeError(f"{check} is of no known kind")
    return violations.selectExpr(f"{index} AS place", f"{count_expr} AS n_failures")


def _count_duplicate_keys(
    df: DataFrame, check: UniqueKeyCheck, measures: list[str], failure_column: str
) -> DataFrame:
    group_keys, count_exprs = check.key, [
        "count(*)" if len(check.key) > 1 else f"count(`{check.key[0]}`)"
    ]
    if check.is_series:
        # Group each series by year with one count per month, which cuts the number of groups by a factor of 12.
        *id_columns, date_column = check.key
        df = df.selectExpr("*", f"nvl(month(`{date_column}`), 1) AS _month")
        group_keys = (*id_columns, F.year(date_column), F.day(date_column))
        count_exprs = [f"count_if(_month = {month})" for month in range(1, 13)]
    duplicates_expr = " + ".join(
        f"IF({count_expr} > 1, 1, 0)" for count_expr in count_exprs
    )
    return df.groupBy(*group_keys).agg(
        *sum_columns(*measures), F.expr(duplicates_expr).alias(failure_column)
    )


def _count_orphans(
    df: DataFrame,
    parent_df: DataFrame,
    column: str,
    measures: list[str],
    failure_column: str,
) -> DataFrame:
    parent_keys = parent_df.selectExpr(f"`{column}`", "true AS _found").distinct()
    joined_df = (
        df.groupBy(column)
        .agg(*sum_columns(*measures))
        .join(parent_keys, column, "left")
    )
    return joined_df.selectExpr(
        "*", f"IF(_found OR `{column}` IS NULL, 0, _rows) AS {failure_column}"
    )


def _count_failures_single_pass(
    df: DataFrame, batched_checks: Mapping[int, Check], relations: Relations
) -> DataFrame:
    """Count failures in a single rollup: row checks, then a unique key check, then a foreign key check on that key."""
    failure_columns = {
        index: f"_failed_{index}"
        for index, check in batched_checks.items()
        if isinstance(check, RowCheck)
    }
    flag_exprs = (
        f"IF(NOT ({batched_checks[index].condition}), 1, 0) AS {name}"
        for index, name in failure_columns.items()
    )
    rollup_df = df.selectExpr("*", "1 AS _rows", *flag_exprs)
    for index, check in batched_checks.items():
        measures, failure_columns[index] = [
            "_rows",
            *failure_columns.values(),
        ], f"_failed_{index}"
        if isinstance(check, UniqueKeyCheck):
            rollup_df = _count_duplicate_keys(
                rollup_df, check, measures, failure_columns[index]
            )
        elif isinstance(check, ForeignKeyCheck):
            rollup_df = _count_orphans(
                rollup_df,
                relations[check.parent],
                check.column,
                measures,
                failure_columns[index],
            )
    map_args = ", ".join(
        f"{index}, nvl(sum({name}), 0)" for index, name in failure_columns.items()
    )
    return rollup_df.agg(F.expr(f"map({map_args}) AS totals")).selectExpr(
        "explode(totals) AS (place, n_failures)"
    )


def _count_failures(
    df: DataFrame,
    declared_checks: Sequence[Check],
    relations: Relations,
    observed_failures: Mapping[str, int],
) -> DataFrame:
    """Return each check's list index (`place`) and failure count (`n_failures`).

    A relation may be an expensive view, so checks are batched into a single evaluation where possible.
    """
    pending_checks, observed_entries = {}, []
    for index, check in enumerate(declared_checks):
        if isinstance(check, RowCheck) and check.condition in observed_failures:
            observed_entries.append(f"{index}, {observed_failures[check.condition]}L")
        else:
            pending_checks[index] = check
    batched_checks = {
        index: check
        for index, check in pending_checks.items()
        if isinstance(check, RowCheck)
    }
    unique_key_indices = [
        index
        for index, check in pending_checks.items()
        if isinstance(check, UniqueKeyCheck)
    ]
    if unique_key_indices:
        key = pending_checks[unique_key_indices[0]].key
        foreign_key_indices = [
            index
            for index, check in pending_checks.items()
            if isinstance(check, ForeignKeyCheck) and check.column in key
        ]
        batched_checks |= {
            index: pending_checks[index]
            for index in unique_key_indices[:1] + foreign_key_indices[:1]
        }
    counts = [
        _count_check_failures(df, index, check, relations)
        for index, check in pending_checks.items()
        if index not in batched_checks
    ]
    if observed_entries:
        counts.append(
            df.sparkSession.sql(
                f"SELECT explode(map({', '.join(observed_entries)})) AS (place, n_failures)"
            )
        )
    return union_by_name(
        [*counts, _count_failures_single_pass(df, batched_checks, relations)]
        if batched_checks
        else counts
    )


def grade(
    checks_by_relation: Mapping[str, Sequence[Check]],
    relations: Relations,
    observed_failures: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per relation and check, with `n_failures` and `status`.

    All relations in `checks_by_relation` are aliases for the same rows, so shared checks run only once. A row check
    is skipped if `observed_failures` already has a count for its condition.
    """
    labels_by_check: dict[Check, list[list[str]]] = {}
    for relation, relation_checks in checks_by_relation.items():
        for check in relation_checks:
            labels_by_check.setdefault(check, []).append(
                [relation, check.name, check.column, check.severity]
            )
    labels_expr = F.from_json(
        F.lit(json.dumps(list(labels_by_check.values()))), "array<array<array<string>>>"
    )[F.col("place")]
    return (
        _count_failures(
            relations[next(iter(checks_by_relation))],
            list(labels_by_check),
            relations,
            observed_failures or {},
        )
        .select(F.explode(labels_expr).alias("label"), "n_failures")
        .selectExpr(
            "label[0] AS relation",
            "label[1] AS check_name",
            "label[2] AS column_name",
            "label[3] AS severity",
            "n_failures",
            f"IF(n_failures = 0, '{PASS}', label[3]) AS status",
        )
    )


def verdict(report: DataFrame) -> DataFrame:
    """Summarize check results in a single row. Any error sets `passed` to false; warnings do not."""
    return report.selectExpr(
        "count(*) AS n_checks",
        f"count_if(status = '{ERROR}') AS n_errors",
        f"count_if(status = '{WARN}') AS n_warnings",
        f"count_if(status = '{ERROR}') = 0 AS passed",
    )
