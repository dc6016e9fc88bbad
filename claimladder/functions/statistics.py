"""Special functions and deterministic random sampling, as Spark expressions.

Samples are generated by hashing key columns instead of calling `rand()`, so they are stable across
task retries and repartitioning.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimladder.functions import ColumnOrName, as_column

# The asymptotic series are accurate to about 1e-13 once the argument is shifted this far from zero.
_SHIFT = 10


def _evaluate_series(x: Column, coefficients: tuple[float, ...]) -> Column:
    """Sum `coefficients[k] / x ** (2 * k)`."""
    inverse_square = 1 / (x * x)
    total = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        total = total * inverse_square + coefficient
    return total


def log_gamma(value: ColumnOrName) -> Column:
    """Compute the log-gamma function for x > 0 using Stirling's series."""
    value = as_column(value).cast("double")
    x = value + _SHIFT
    correction = (
        _evaluate_series(x, (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)) / x
    )
    rising_factorial = math.prod((value + k for k in range(1, _SHIFT)), start=value)
    return (
        (x - 0.5) * F.ln(x)
        - x
        + 0.5 * math.log(2 * math.pi)
        + correction
        - F.ln(rising_factorial)
    )


def digamma(value: ColumnOrName) -> Column:
    """Compute the derivative of the log-gamma function for x > 0."""
    value = as_column(value).cast("double")
    x = value + _SHIFT
    correction = _evaluate_series(x, (1 / 12, -1 / 120, 1 / 252, -1 / 240, 1 / 132)) / (
        x * x
    )
    reciprocal_sum = sum((1 / (value + k) for k in range(1, _SHIFT)), start=1 / value)
    return F.ln(x) - 0.5 / x - correction - reciprocal_sum


def random_uniform(stream: str, *key_columns: ColumnOrName) -> Column:
    """Draw a uniform sample from the open interval (0, 1). Samples from different streams are independent."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(stream), *key_columns), 12)
    return (bits + 0.5) / float(2**52)


def random_normal(stream: str, *key_columns: ColumnOrName) -> Column:
    """Draw a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.ln(random_uniform(f"{stream} radius", *key_columns)))
    return radius * F.cos(2 * math.pi * random_uniform(f"{stream} angle", *key_columns))
