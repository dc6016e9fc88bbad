"""Exact money arithmetic.

Amounts are stored as doubles and processed as integer cents (`long`) in every job. Sums of cents are exact,
independent of row order and much faster to aggregate than high-precision decimals. Totals can reach
9.2e16 currency units; beyond that, Spark's ANSI mode raises an overflow error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimladder.functions import ColumnOrName, as_column, integer_divide

FACTOR_SCALE = 10_000

# Fixed-point scale for `exact_sum`. It represents twelfths of a cent and amounts with 8 decimal places exactly.
_SUBUNITS_PER_CENT = 12_000_000


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return F.rint(as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents) / 100


def scale_cents(cents: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply cents by a positive factor with at most four decimal places, rounding half away from zero.

    The factor's integer and fractional parts are applied separately to avoid overflowing a `long`.
    """
    cents = as_column(cents)
    scaled_factor = F.rint(as_column(factor) * FACTOR_SCALE).cast("long")
    rounding_offset = F.when(cents < 0, -FACTOR_SCALE // 2).otherwise(FACTOR_SCALE // 2)
    fraction = integer_divide(
        cents * (scaled_factor % FACTOR_SCALE) + rounding_offset, FACTOR_SCALE
    )
    return cents * integer_divide(scaled_factor, FACTOR_SCALE) + fraction


def round_to_cent(amount: ColumnOrName) -> Column:
    """Round a non-negative computed amount to the nearest cent, avoiding a costly per-row decimal conversion."""
    return F.floor(as_column(amount) * 100 + 0.5) / 100


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts with fractional cents. The result is order-independent and exact at half-cent boundaries.

    Cents and leftover subunits are integer-valued, so doubles sum them exactly up to 9e13 currency units.
    """
    raw_cents = as_column(amount) * 100
    cents = F.sum(F.rint(raw_cents))
    subunits = F.sum(F.rint((raw_cents - F.rint(raw_cents)) * _SUBUNITS_PER_CENT))
    fraction = (subunits / _SUBUNITS_PER_CENT).try_cast("decimal(28,10)")
    total = (cents.try_cast("decimal(18,0)") + fraction) * F.expr("0.01")
    return F.coalesce(total.cast("double"), cents / 100)


def reserve_cents() -> Column:
    """Return a snapshot's case reserve plus expense reserve in cents, or null if either is null."""
    return to_cents("case_reserve_amount") + to_cents("expense_reserve_amount")
