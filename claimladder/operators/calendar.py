"""The calendar of claim valuation months."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions import ColumnOrName, as_column
from claimladder.functions.dates import index_of, month_index

# Upper bound on the row count of a valid calendar: one row per month for the years 1 to 9999.
MAX_MONTHS = 12 * 9999


class UnsoundCalendar(ValueError):
    """Raised when the calendar has duplicate months or a value that is not the first day of a month."""


class Calendar:
    """The staged calendar, validated to contain each month at most once. It may have gaps.

    Validation bounds its size regardless of the size of the book, which makes it safe to broadcast. Its months
    are also known at planning time, so date bounds are pushed down to scans of the large tables as literals.
    """

    def __init__(self, staged: DataFrame):
        self.staged = staged

    @cached_property
    def inflation(self) -> dict[date, float]:
        """The price index of each month, in chronological order."""
        rows = self.staged.select("date_month", "macro_inflation_factor").take(
            MAX_MONTHS + 1
        )
        if len(dict(rows)) < len(rows) or not all(
            month and month.day == 1 for month, _ in rows
        ):
            raise UnsoundCalendar(
                "The calendar must name each month once, by its first day."
            )
        return dict(sorted(rows))

    @property
    def is_sound(self) -> bool:
        try:
            return self.inflation is not None
        except UnsoundCalendar:
            return False

    @property
    def months(self) -> list[date]:
        return list(self.inflation)

    @property
    def first_index(self) -> int:
        return index_of(self.months[0]) if self.months else 0

    def last_index(self, cutoff: date = date.max) -> int:
        """Return the index of the last month up to the cutoff, or a sentinel below all valid indexes if none exists."""
        return max(
            (index_of(month) for month in self.months if month <= cutoff),
            default=-(2**30),
        )

    @property
    def decembers(self) -> list[date]:
        return [month for month in self.months if month.month == 12]

    @property
    def closed_years(self) -> list[int]:
        """The years whose December is in the calendar."""
        return [december.year for december in self.decembers]

    @property
    def last_closed_year(self) -> int:
        """The latest closed year, or a sentinel below all valid years if none exists."""
        return max(self.closed_years, default=-(2**26))

    def lookup(self, **columns: ColumnOrName) -> DataFrame:
        """Select and alias calendar columns, with a broadcast hint so that joins avoid a shuffle."""
        selected = self.staged.select(
            *(as_column(column).alias(name) for name, column in columns.items())
        )
        return F.broadcast(selected) if len(self.months) <= MAX_MONTHS else selected

    def by_index(self, month_column: str) -> DataFrame:
        """Map `month_index` to the month's first day. An inner join drops months that are not in the calendar."""
        return self.lookup(
            month_index=month_index("date_month"), **{month_column: "date_month"}
        )
