"""Validate raw rows and assign a rejection reason to those that fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimladder.functions.keys import any_null
from claimladder.operators import rules
from claimladder.operators.checks import check_relationship, check_unique_combination
from claimladder.operators.grading import ERROR
from claimladder.operators.joins import lookup_join
from claimladder.sources.scratch import materialized

# Provisional rejection reason for an otherwise valid row with a duplicate key.
CONTESTED = "contested"

# SQL expressions that make up the unique key of each table's accepted rows.
UNIQUE_KEYS = {
    "raw_policy": ["policy_number"],
    "raw_exposure": ["policy_number", "date_month"],
    "raw_claims": ["claim_id"],
    "raw_payments": ["payment_id"],
    "raw_reserve_snapshot": ["claim_id", "trunc(valuation_date, 'month')"],
    "raw_transactions": ["transaction_id"],
}


def _row_rejection_reason(source: str) -> Column:
    """Return the reason for the first failed row-level rule of error severity, or null if none fails."""
    reason = F.when(any_null(rules.required_columns(source)), "null_value")
    for column, values in rules.ACCEPTED_VALUES.get(source, {}).items():
        reason = reason.when(~F.col(column).isin(*values), "bad_value")
    for column, severity in rules.SIGNED_AMOUNTS.get(source, {}).items():
        if severity == ERROR:
            reason = reason.when(F.col(column) < 0, "bad_value")
    if source in rules.DATE_ORDERS:
        reason = reason.when(~F.expr(rules.DATE_ORDERS[source].condition), "date_order")
    return reason


def _key_columns(source: str) -> dict[str, Column]:
    return {
        f"_key_{index}": F.expr(key_sql)
        for index, key_sql in enumerate(UNIQUE_KEYS[source])
    }


def _join_rejection_reasons(
    df: DataFrame, violations: DataFrame, keys: list[str]
) -> DataFrame:
    """Fill null `reason` values with the `finding` for the row's key.

    `violations` is expected to contain few keys and must have a row count for each in `n_rows`.
    """
    joined = lookup_join(
        df, materialized(violations), keys, spread_by=df.columns, counted_in="n_rows"
    )
    return joined.withColumn("reason", F.coalesce("reason", "finding")).select(
        *df.columns
    )


def validate_rows(
    df: DataFrame, source: str, accepted_parents: DataFrame | None = None
) -> DataFrame:
    """Add a rejection `reason` to each row of a raw table, or null if the row is accepted.

    The first applicable reason is used: `null_value`, `bad_value`, `date_order`, `orphan` (no accepted parent), then
    `CONTESTED`, which `resolve_duplicates` handles later. Orphans and duplicates are detected on per-key counts, so
    full rows are only joined to the few keys with violations.
    """
    key_cols = _key_columns(source)
    validated = df.withColumns({**key_cols, "reason": _row_rejection_reason(source)})
    foreign_key = None if accepted_parents is None else rules.PARENTS[source][0]
    if foreign_key and foreign_key != UNIQUE_KEYS[source][0]:
        # Only here can an orphan share a unique key with a non-orphan.
        # Flag orphans first so they do not count as duplicates of valid rows.
        orphans = check_relationship(df, foreign_key, accepted_parents)
        validated = _join_rejection_reasons(
            validated, orphans.withColumn("finding", F.lit("orphan")), [foreign_key]
        )
    duplicate_reason = F.when(F.count_if(F.isnull("reason")) > 1, CONTESTED)
    keys = validated.groupBy(*key_cols).agg(
        F.count("*").alias("n_rows"), duplicate_reason.alias("finding")
    )
    if foreign_key == UNIQUE_KEYS[source][0]:
        keys = keys.join(
            accepted_parents.selectExpr(
                f"{foreign_key} AS _key_0", "true AS has_parent"
            ),
            "_key_0",
            "left",
        )
        keys = keys.withColumn(
            "finding", F.expr("IF(has_parent, finding, 'orphan')")
        ).drop("has_parent")
    return _join_rejection_reasons(
        validated, keys.filter("finding IS NOT NULL"), list(key_cols)
    ).drop(*key_cols)


def resolve_duplicates(df: DataFrame, source: str) -> DataFrame:
    """Deduplicate `CONTESTED` rows, returning their final `reason` and the row count for each in `n_rows`.

    Extra copies of an identical row are marked `repeat`. The remaining copy is accepted unless other distinct rows
    share its key, in which case each is marked `duplicate_key`.
    """
    key_cols = _key_columns(source)
    distinct_rows = materialized(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumns(key_cols)
    )
    duplicate_keys = check_unique_combination(distinct_rows, list(key_cols))
    reason_counts_sql = """stack(2,
        IF(n_rows > 1, 'duplicate_key', NULL), 1L, 'repeat', n_copies - 1) AS (reason, n_rows)"""
    joined = lookup_join(
        distinct_rows,
        duplicate_keys,
        list(key_cols),
        spread_by=df.columns,
        counted_in="n_rows",
    )
    return joined.selectExpr(*df.columns, reason_counts_sql).filter("n_rows > 0")


def flag_ambiguous_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a `reason` that flags rows with a null or duplicate id."""
    duplicate_ids = check_unique_combination(df, [id_col])
    reason = F.when(F.isnull(id_col), "null_id").when(
        F.col("n_rows") > 1, "repeated_id"
    )
    joined = lookup_join(df, duplicate_ids, [id_col], spread_by=df.columns)
    return joined.select(*df.columns, reason.alias("reason"))
