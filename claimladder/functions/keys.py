"""Surrogate keys and null checks for key columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimladder.functions import ColumnOrName, as_column

NULL_PLACEHOLDER = "_surrogate_key_null_"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 of the values cast to strings and joined by `-`. Nulls and empty strings hash differently."""
    parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(NULL_PLACEHOLDER))
        for column in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
