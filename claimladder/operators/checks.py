"""Data quality checks. Each returns its violations, so an empty result passes. Only `check_not_null` rejects nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions.keys import all_not_null, any_null


def _counted(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where any of the given columns is null."""
    return df.filter(any_null(columns))


def check_expression(df: DataFrame, condition: str) -> DataFrame:
    """Return rows where the SQL condition is false."""
    return df.filter(f"NOT ({condition})")


def check_non_negative(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where any of the given columns is negative."""
    return check_expression(df, " AND ".join(f"`{column}` >= 0" for column in columns))


def check_date_order(
    df: DataFrame, start_column: str, end_column: str, allow_equal: bool = True
) -> DataFrame:
    """Return rows where the start and end dates are out of order."""
    return check_expression(
        df, f"`{start_column}` {'<=' if allow_equal else '<'} `{end_column}`"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their counts in `n_rows`."""
    return check_unique_combination(df.filter(all_not_null(column)), [column])


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys with their counts in `n_rows`. Nulls within a key compare as equal."""
    return _counted(df, *columns).filter("n_rows > 1")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return values that are not in the accepted list, with their counts in `n_rows`."""
    return _counted(df.filter(~F.col(column).isin(*values)), column)


def check_relationship(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return orphan foreign keys with their counts in `n_rows`. Aggregates before the join to avoid hot-key skew."""
    parent_keys = parent_df.select(F.col(parent_column or column).alias(column))
    return _counted(child_df.filter(all_not_null(column)), column).join(
        parent_keys, column, "left_anti"
    )
