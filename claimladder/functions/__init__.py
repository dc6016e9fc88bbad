"""Column helpers. Each takes columns or column names and returns a built-in Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, truncating towards zero, without casting to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]
