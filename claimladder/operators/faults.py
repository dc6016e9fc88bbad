"""Data quality reports for data stewards: invalid rows and values in a book's raw tables, one report per issue type."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.operators import checks, rules
from claimladder.operators.joins import lookup_join, bloom_prefilter, union_by_name
from claimladder.operators.similarity import join_within_one_edit
from claimladder.sources.schemas import BOOK_TABLES, RAW_SCHEMAS
from claimladder.sources.scratch import materialized

SourceLoader = Callable[[str], DataFrame]

# Maps each child table to its (foreign key column, parent table).
References = Mapping[str, tuple[str, str]]

# Maps each key name to its (table, SQL for the date component). The ID component is the table's first column.
KEYS = {
    "payment": ("raw_payments", "date(NULL)"),
    "transaction": ("raw_transactions", "date(NULL)"),
    "policy_month": ("raw_exposure", "date_month"),
    "claim_date": ("raw_reserve_snapshot", "valuation_date"),
    "claim_month": ("raw_reserve_snapshot", "trunc(valuation_date, 'month')"),
}

# The date column that data stewards use to locate a row in each table.
ROW_DATES = {
    "raw_policy": "inception_date",
    "raw_exposure": "date_month",
    "raw_payments": "payment_date",
    "raw_reserve_snapshot": "valuation_date",
}


def row_identity_columns(table: str) -> list[Column]:
    """Return the `source_name` and `row_key` columns that identify a raw table's rows in a report."""
    return [
        F.lit(table).alias("source_name"),
        F.col(RAW_SCHEMAS[table].names[0]).alias("row_key"),
    ]


def _with_source_labels(
    value_counts: DataFrame, table: str, column: str, value_alias: str
) -> DataFrame:
    label_exprs = (f"'{table}' AS source_name", f"'{column}' AS column_name")
    return value_counts.selectExpr(*label_exprs, f"{column} AS {value_alias}", "n_rows")


def find_missing_values(load_source: SourceLoader) -> DataFrame:
    """Find rows with nulls in required columns and list the affected column names."""
    reports = []
    for table in BOOK_TABLES:
        required_columns = rules.required_columns(table)
        null_columns = F.concat_ws(
            ",",
            *(
                F.expr(f"IF({column} IS NULL, '{column}', NULL)")
                for column in required_columns
            ),
        )
        violations = checks.check_not_null(load_source(table), *required_columns)
        reports.append(
            violations.select(
                *row_identity_columns(table), null_columns.alias("null_columns")
            )
        )
    return union_by_name(reports)


def _hash_rows_by_key(load_source: SourceLoader, key_name: str) -> DataFrame:
    """Return each row's `key` (a struct, for null-safe matching) and `version` (a hash of all its values)."""
    table, key_date = KEYS[key_name]
    df = load_source(table)
    key = F.expr(
        f"struct('{key_name}' AS key_name, {df.columns[0]} AS key_id, {key_date} AS key_date) AS key"
    )
    hash_inputs = [part for column in df.columns for part in (F.isnull(column), column)]
    return df.select(key, F.xxhash64(*hash_inputs).alias("version"))


def find_duplicate_keys(load_source: SourceLoader) -> DataFrame:
    """Find duplicate keys. `n_versions` is 1 for exact duplicates and greater for conflicting rows.

    Keys are counted first, and versions are counted only for duplicate keys. Full rows are never shuffled.
    """
    row_hashes = union_by_name(
        _hash_rows_by_key(load_source, key_name) for key_name in KEYS
    )
    duplicate_counts = checks.check_unique_combination(
        row_hashes.select("key.*"), ["key_name", "key_id", "key_date"]
    )
    duplicate_keys = materialized(
        duplicate_counts.select(
            F.struct("key_name", "key_id", "key_date").alias("key"), "n_rows"
        )
    )
    candidates = bloom_prefilter(row_hashes, duplicate_keys, "key")
    return (
        lookup_join(
            candidates,
            duplicate_keys,
            ["key"],
            spread_by=["version"],
            how="inner",
            counted_in="n_rows",
        )
        .groupBy("key.key_name", "key.key_id", "key.key_date", "n_rows")
        .agg(F.count_distinct("version").alias("n_versions"))
    )


def find_invalid_categories(load_source: SourceLoader) -> DataFrame:
    """Find categorical values that are not among their column's accepted values."""
    return union_by_name(
        _with_source_labels(
            checks.check_accepted_values(load_source(table), column, values),
            table,
            column,
            "bad_value",
        )
        for table, values_by_column in rules.ACCEPTED_VALUES.items()
        for column, values in values_by_column.items()
    )


def find_orphan_keys(
    load_source: SourceLoader, references: References = rules.PARENTS
) -> DataFrame:
    """Find policy numbers and claim IDs that are referenced but missing from their parent table."""
    return union_by_name(
        _with_source_labels(
            checks.check_relationship(load_source(table), column, load_source(parent)),
            table,
            column,
            "missing_key",
        )
        for table, (column, parent) in references.items()
    )


def find_repair_candidates(
    load_source: SourceLoader, references: References = rules.PARENTS
) -> DataFrame:
    """Match each orphan key to every parent key within edit distance 1, or to nulls if there is none.

    IDs are trimmed of spaces and ASCII-uppercased first, so `distance` 0 means they are equal after normalization.
    `is_sole_nearest` marks a unique closest match, the only kind that is safe to apply without manual review.
    """

    def normalize_key(column_name: str) -> Column:
        return F.translate(F.trim(column_name), ascii_lowercase, ascii_uppercase)

    orphans = materialized(
        find_orphan_keys(load_source, references).withColumn(
            "sought", normalize_key("missing_key")
        )
    )
    parent_keys = union_by_name(
        load_source(table).selectExpr(
            f"'{column}' AS column_name", f"{column} AS parent_key"
        )
        for column, table in sorted(set(references.values()))
    )
    join_keys = ["column_name", "sought"]
    candidates = parent_keys.withColumn("offered", normalize_key("parent_key"))
    matches = join_within_one_edit(
        orphans.select(*join_keys).distinct(),
        "sought",
        candidates,
        "offered",
        by=["column_name"],
    )
    n_within_distance = F.count("*").over(
        Window.partitionBy(*join_keys).orderBy("distance")
    )
    return orphans.join(
        matches.withColumn("as_near", n_within_distance), join_keys, "left"
    ).selectExpr(
        "source_name",
        "missing_key",
        "n_rows",
        "parent_key",
        "distance",
        "as_near <=> 1 AS is_sole_nearest",
    )


def find_negative_amounts(load_source: SourceLoader) -> DataFrame:
    """Return one row per negative amount, with its severity."""
    reports = []
    for table, severities in rules.SIGNED_AMOUNTS.items():
        stack_args = ", ".join(
            f"'{column}', {column}, '{severity}'"
            for column, severity in severities.items()
        )
        reports.append(
            checks.check_non_negative(load_source(table), *severities).select(
                *row_identity_columns(table),
                F.col(ROW_DATES[table]).alias("row_date"),
                F.expr(
                    f"stack({len(severities)}, {stack_args}) AS (column_name, amount, severity)"
                ),
            )
        )
    negative_amounts = union_by_name(reports).filter("amount < 0")
    return negative_amounts.select(
        "source_name", "column_name", "row_key", "row_date", "amount", "severity"
    )


def find_date_order_violations(load_source: SourceLoader) -> DataFrame:
    """Find policies that expire on or before inception, and claims reported before their accident date."""
    return union_by_name(
        checks.check_date_order(load_source(table), *rule).select(
            *row_identity_columns(table),
            F.col(rule.earlier).alias("first_date"),
            F.col(rule.later).alias("second_date"),
        )
        for table, rule in rules.DATE_ORDERS.items()
    )


def find_implausible_rows(load_source: SourceLoader) -> DataFrame:
    """Count violations per ID and plausibility rule. Each table is scanned once for all of its rules."""
    reports = []
    for table, conditions in rules.PLAUSIBILITY.items():
        invalid_df = checks.check_expression(
            load_source(table), " AND ".join(f"({sql})" for sql in conditions.values())
        )
        map_args = ", ".join(f"'{rule}', {sql}" for rule, sql in conditions.items())
        reports.append(
            invalid_df.select(
                *row_identity_columns(table),
                F.expr(f"explode(map({map_args})) AS (rule, holds)"),
            )
        )
    violations = union_by_name(reports).filter("NOT holds")
    return violations.groupBy("source_name", "rule", "row_key").agg(
        F.count("*").alias("n_rows")
    )
