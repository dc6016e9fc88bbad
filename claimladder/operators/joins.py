"""Skew-resistant joins for tables in which a single key accounts for a large share of the rows.

A storm is booked under one claim and a fleet under one policy, so a plain shuffle on either ID can send
a third of a table to one task. These joins match rows against a lookup table with one row per key. They
broadcast that table only if Spark's estimate of its size is within the session's broadcast threshold.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.functions import sum_columns
from claimladder.functions.keys import all_not_null, any_null
from claimladder.functions.statistics import random_uniform

ROWS_PER_SALT = 50_000
MAX_SALTS = 20_000
MAX_HOT_KEYS = 1_000
SIEVE_WORDS = 1 << 21

# Approximate number of rows sampled per salt bucket when estimating a key's row count.
_PROBES_PER_SALT = 50

_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast threshold. If known to be empty, it fits even with broadcasts disabled."""
    threshold = _broadcast_threshold(df.sparkSession)
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max(
        threshold, 0
    )


@contextmanager
def broadcasts_within(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the session's broadcast threshold at `n_bytes`, so that larger join sides are shuffled."""
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD)
    spark.conf.set(_BROADCAST_THRESHOLD, min(_broadcast_threshold(spark), n_bytes))
    try:
        yield
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD, original_threshold)


def prune_lookup(lookup: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune a large lookup table to the join keys present in a batch.

    If the batch's keys can be broadcast, a semi join filters the lookup during the scan, so the downstream join
    shuffles only the rows that the batch needs. This costs one extra read of the batch.
    """
    keys = batch.select(key)
    if fits_broadcast(lookup) or not fits_broadcast(keys):
        return lookup
    return lookup.join(F.broadcast(keys), key, "left_semi")


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Reduce the shuffle of a downstream inner join by keeping only matching rows and a few false positives.

    Each lookup key sets three bits in one of `SIEVE_WORDS` words. This blocked Bloom filter is broadcast and has at
    most one row per word. It rejects 90% of non-matching rows at 20 million keys, and fewer as it saturates. The
    join key must have the same type on both sides.
    """
    if fits_broadcast(lookup):
        return rows
    word_index = F.pmod(F.xxhash64(key), F.lit(SIEVE_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {offset}) & 63))"
            for offset in (46, 52, 58)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), may_match, "left_semi")


def preaggregated_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    measures: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table to rows whose measures will only be summed downstream.

    Before a shuffle join, the measures are pre-aggregated by all other columns. Those are the join key
    and coarse attributes such as a month, so even the hottest key is reduced to a few rows.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    group_keys = [column for column in rows.columns if column not in measures]
    return rows.groupBy(*group_keys).agg(*sum_columns(*measures)).join(lookup, key, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Join rows to a lookup table without pre-aggregating them. Supports left, inner, semi and anti joins.

    In a shuffle join, hot keys are salted with a hash of `spread_by`, and only their lookup rows are replicated
    for each salt. Rows with a null key never match and are also salted. The salt is deterministic, so a retried
    task sends each row to the same partition. Rows with equal `spread_by` values share a salt; the join keeps
    a plan shape that lets adaptive query execution (AQE) split the resulting skewed partition.

    If a lookup column already holds each key's row count, pass its name as `counted_in` to skip the sampling pass.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    key_sizes = (
        lookup.select(*keys, F.col(counted_in).alias("_size"))
        if counted_in
        else _estimate_key_sizes(rows, keys, spread_by)
    )
    salted_rows, salted_lookup = _salt_join_sides(
        rows, lookup, keys, spread_by, key_sizes
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def detail_join(
    parents: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform a one-to-many left join from parents to details, salted as in `lookup_join`.

    AQE cannot split the right side of a left join, so `spread_by` must distinguish even duplicate detail rows.
    A hot key always has details, so unmatched replicas of its parent row are dropped.
    """
    keys = list(keys)
    flagged_details = details.withColumn("_is_detail", F.lit(True))
    salted_details, salted_parents = _salt_join_sides(
        flagged_details,
        parents,
        keys,
        spread_by,
        _estimate_key_sizes(details, keys, spread_by),
    )
    joined_df = salted_parents.join(salted_details, [*keys, "_salt"], "left")
    return joined_df.filter("_is_detail OR _salts IS NULL").drop(
        "_salt", "_salts", "_is_detail"
    )


def hot_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the keys that `lookup_join` would salt, up to `MAX_HOT_KEYS`, with their salt counts."""
    return _find_hot_keys(_estimate_key_sizes(rows, list(keys), spread_by), list(keys))


def _salt_join_sides(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    key_sizes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to the rows and replicate the lookup per salt, with each hot key's salt count in `_salts`."""
    hot_keys_df = F.broadcast(_find_hot_keys(key_sizes, keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(
        F.xxhash64(*spread_by), F.when(any_null(keys), MAX_SALTS).otherwise(n_salts)
    )
    salted_rows = (
        rows.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    return salted_rows, lookup.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )


def _estimate_key_sizes(
    rows: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> DataFrame:
    """Estimate the row count (`_size`) of frequent keys from a sample, without shuffling the full table."""
    sample_fraction = _PROBES_PER_SALT / ROWS_PER_SALT
    sampled_rows = rows.filter(
        random_uniform("probe", *keys, *spread_by) < sample_fraction
    )
    return sampled_rows.groupBy(*keys).agg(
        (F.count("*") / sample_fraction).alias("_size")
    )


def _find_hot_keys(key_sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys and their salt counts; any other key has at most about 0.1% of the rows.

    Size estimates affect only partitioning, not the join result.
    """
    return (
        key_sizes.filter(all_not_null(*keys))
        .select(*keys, F.ceil(F.col("_size") / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
        .withColumn("_salts", F.least("_salts", F.lit(MAX_SALTS)))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join two aggregates with null-safe equality, so that a null key is a valid segment."""
    renamed_right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    join_condition = F.expr(" AND ".join(f"`{key}` <=> `_right_{key}`" for key in keys))
    return left.join(renamed_right, join_condition, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
