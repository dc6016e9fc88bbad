"""A book of business: the source tables used by the jobs, looked up by name and staged lazily."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.functions.dates import in_months
from claimladder.operators import staging
from claimladder.operators.calendar import Calendar
from claimladder.sources.readers import read_source

# The date the raw tables were extracted. Jobs with a cutoff date use it as their default.
EXTRACT_DATE = date(2025, 12, 31)


class Book:
    """Loads source tables lazily, so a job depends only on the sources it uses."""

    def __init__(self, reader: Callable[[str], DataFrame]):
        self.source = cache(reader)
        self.batches = cache(self._batches)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Book":
        """Open a book from a directory of Parquet tables or from `catalog:<namespace>`."""
        return cls(partial(read_source, spark, str(location)))

    def with_sources(self, overrides: Mapping[str, DataFrame]) -> "Book":
        """Return a copy of this book with the given sources overridden."""
        return Book(
            lambda name: overrides[name] if name in overrides else self.source(name)
        )

    def reserves_in(self, months: Collection[date]) -> DataFrame:
        """Return the reserve snapshots with a valuation date in the given months."""
        return self.reserves.filter(in_months("valuation_date", months))

    def holding(self, name: str, keys: DataFrame) -> DataFrame:
        """Return at least the source rows matching `keys`: the full source, unless it is stored by those keys."""
        return self.source(name)

    def _batches(self, feed: str) -> dict[date, list[int]]:
        """Return the delivery count and a checksum of delivery IDs for each batch month of a feed."""
        stats_df = (
            self.source(feed)
            .groupBy("batch_month")
            .agg(F.count("*"), F.bit_xor(F.xxhash64("delivery_id")))
        )
        return {month: stats for month, *stats in stats_df.collect()}

    @cached_property
    def policies(self) -> DataFrame:
        return staging.stage_policies(self.source("raw_policy"))

    @cached_property
    def exposure(self) -> DataFrame:
        return staging.stage_exposure(self.source("raw_exposure"))

    @cached_property
    def claims(self) -> DataFrame:
        return staging.stage_claims(self.source("raw_claims"))

    @cached_property
    def payments(self) -> DataFrame:
        return staging.stage_payments(self.source("raw_payments"))

    @cached_property
    def reserves(self) -> DataFrame:
        return staging.stage_reserves(self.source("raw_reserve_snapshot"))

    @cached_property
    def transactions(self) -> DataFrame:
        return staging.stage_transactions(self.source("raw_transactions"))

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar(staging.stage_calendar(self.source("raw_calendar")))

    @property
    def periods(self) -> DataFrame:
        return self.source("macro_periods")
