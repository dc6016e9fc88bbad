"""Month arithmetic. A month index counts months since year 0, so month ranges are integer ranges."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimladder.functions import ColumnOrName, as_column

_ANCHOR_DATE = date(2000, 1, 1)


def index_of(month: date) -> int:
    """Return the month index of a Python date."""
    return month.year * 12 + month.month - 1


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given index."""
    return F.add_months(
        date_literal(_ANCHOR_DATE), as_column(index) - index_of(_ANCHOR_DATE)
    )


def development_month(
    accident_date: ColumnOrName, valuation_date: ColumnOrName
) -> Column:
    """Count the month boundaries between two dates. For example, 31 January to 1 February gives 1."""
    return (month_index(valuation_date) - month_index(accident_date)).cast("long")


def development_year(
    accident_year: ColumnOrName, valuation_year: ColumnOrName
) -> Column:
    """Return the development year, counting the accident year as year 1."""
    return as_column(valuation_year) - as_column(accident_year) + 1


def in_month_indexes(column: str, indexes: Iterable[int]) -> Column:
    """Check whether a date falls in the given months, using range filters that support Parquet predicate pushdown."""
    months = set(indexes)
    starts = sorted(index for index in months if index - 1 not in months)
    ends = sorted(index + 1 for index in months if index + 1 not in months)

    def first_day_sql(index: int) -> str:
        return f"make_date({index // 12}, {index % 12 + 1}, 1)"

    ranges = [
        f"`{column}` >= {first_day_sql(start)} AND `{column}` < {first_day_sql(end)}"
        for start, end in zip(starts, ends)
    ]
    return F.expr(" OR ".join(ranges) or "false")


def in_months(column: str, months: Iterable[date]) -> Column:
    return in_month_indexes(column, map(index_of, months))
