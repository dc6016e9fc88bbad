"""Test column helper functions against Python reference calculations."""

import hashlib
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimladder.functions import dates, keys, money, statistics
from tests.books import day


def test_scale_cents_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    cases = [
        (10, 10500),
        (-10, 10500),
        (1, 5000),
        (-1, 4999),
        (10**14 - 1, 11863),
        (1 - 10**14, 299999),
        (0, 1),
    ]
    cases += [
        (rng.randint(-(10**digits), 10**digits), rng.randint(1, 600) * 50)
        for digits in [3, 8, 13] * 1000
    ]
    table = pa.table(
        {
            "amount": [cents / 100 for cents, _ in cases],
            "factor": [bps / 10_000 for _, bps in cases],
        }
    )
    scaled_df = spark.createDataFrame(table).select(
        money.scale_cents(money.to_cents("amount"), "factor")
    )
    expected = [
        int((Decimal(cents) * bps / 10_000).quantize(1, ROUND_HALF_UP))
        for cents, bps in cases
    ]
    assert [row[0] for row in scaled_df.collect()] == expected


def test_month_arithmetic_uses_calendar_month_boundaries(spark):
    start = dates.date_literal(day("2023-01-31"))
    end = dates.date_literal(day("2023-02-01"))
    row = (
        spark.range(1)
        .select(
            dates.development_month(start, end),
            dates.month_from_index(dates.month_index(start)),
        )
        .first()
    )
    assert tuple(row) == (1, day("2023-01-01"))


def test_in_months_matches_only_dates_in_given_months(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2023-10-01', DATE '2024-06-30')) AS day"
    )
    months = [
        day("2024-02-01"),
        day("2023-11-01"),
        day("2024-01-01"),
        day("2024-02-01"),
    ]
    assert days_df.filter(dates.in_months("day", months)).count() == 30 + 31 + 29
    assert days_df.filter(dates.in_months("day", [])).count() == 0


def test_surrogate_key_concatenates_columns_and_distinguishes_null_from_empty(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('é', 1), ('', 1), (NULL, 1) AS t (name, number)"
    )
    digests = [
        row[0] for row in df.select(keys.surrogate_key("name", "number")).collect()
    ]
    assert digests[0] == hashlib.md5("é-1".encode()).hexdigest()
    assert len(set(digests)) == 3


def test_log_gamma_and_digamma_match_reference_values(spark):
    points_df = spark.createDataFrame(
        pa.table({"x": [0.01, 0.5, 1.0, 7.3, 1000.0, 1e9]})
    )
    for x, log_gamma, digamma in points_df.select(
        "x", statistics.log_gamma("x"), statistics.digamma("x")
    ).collect():
        derivative = (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (
            x * 0.00002
        )
        assert log_gamma == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-12)
        assert digamma == pytest.approx(derivative, rel=1e-8)


def test_random_normal_is_standard_independent_and_deterministic(spark):
    first = statistics.random_normal("first", "id")
    second = statistics.random_normal("second", "id")
    aggregations = [F.avg(first), F.stddev(first), F.corr(first, second), F.max(first)]
    stats, partitioned_stats = (
        spark.range(0, 100_000, numPartitions=n).agg(*aggregations).first()
        for n in (1, 7)
    )
    assert stats[:3] == pytest.approx((0, 1, 0), abs=0.015)
    assert stats[3] == partitioned_stats[3]
