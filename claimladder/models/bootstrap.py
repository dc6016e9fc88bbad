"""Estimate chain ladder sampling uncertainty with a claim-level Poisson bootstrap."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.functions.dates import development_year
from claimladder.functions.money import from_cents
from claimladder.operators import chain_ladder
from claimladder.operators.calendar import Calendar
from claimladder.operators.ledger import incurred_at_year_end
from claimladder.plans.reserving import loss_entries

N_REPLICATES = 500


def replicate_triangles(
    ledger: DataFrame, calendar: Calendar, n_replicates: int, seed: int = 0
) -> DataFrame:
    """Build an incurred triangle per replicate, giving each claim a Poisson(1) weight. Replicate 0 is unweighted.

    Weights are derived from a hash of the claim id and the replicate, so they do not depend on partitioning. Each
    task applies the weights by matrix multiplication and emits only partial sums, which avoids exploding claims
    into one row per replicate.
    """
    years = calendar.closed_years
    claims = ledger.groupBy(
        "claim_id", F.year("accident_month").alias("accident_year")
    ).agg(
        F.count("*"),
        *(F.sum(incurred_at_year_end(year)).alias(str(year)) for year in years)
    )
    keyed_claims = claims.select(
        F.xxhash64(F.lit(seed), "claim_id").alias("key"),
        "accident_year",
        *map(str, years)
    )
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(18)]
    )

    def sample_weights(keys: np.ndarray) -> np.ndarray:
        # SplitMix64 generator, seeded with each claim's key.
        bits = (
            keys.view(np.uint64)
            + np.arange(n_replicates + 1, dtype=np.uint64)[:, None] * 0x9E3779B97F4A7C15
        )
        bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
        bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
        weights = np.searchsorted(
            poisson_cdf, ((bits ^ (bits >> 31)) >> 11) * 2.0**-53, side="right"
        )
        weights[0] = 1
        return weights

    def compute_weighted_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for accident_year, group in batch.groupby("accident_year"):
                cents = sample_weights(group["key"].to_numpy()) @ group.iloc[
                    :, 2:
                ].to_numpy(np.int64)
                totals[accident_year] = totals.get(accident_year, 0) + cents
        index = pd.MultiIndex.from_product(
            [range(n_replicates + 1), years], names=["replicate", "valuation_year"]
        )
        for accident_year, cents in totals.items():
            yield pd.DataFrame(
                {"accident_year": accident_year, "cents": cents.ravel()}, index
            ).reset_index()

    return (
        keyed_claims.mapInPandas(
            compute_weighted_sums,
            "replicate int, valuation_year int, accident_year int, cents long",
        )
        .where("valuation_year >= accident_year")
        .groupBy("replicate", "accident_year", "valuation_year")
        .agg(from_cents(F.sum("cents")).alias("incurred_amount"))
        .withColumn("dev_year", development_year("accident_year", "valuation_year"))
    )


def summarise_replicate_ultimates(replicates: DataFrame) -> DataFrame:
    """Refit the chain ladder on each replicate and compute summary statistics of ultimate loss per accident year."""
    group_cols = ["replicate"]
    triangles = chain_ladder.materialise_triangle(replicates, group_cols)
    ultimates = chain_ladder.ultimate_loss(
        triangles, chain_ladder.mean_factors(triangles, group_cols), group_cols
    )
    resampled_loss = F.when(F.col("replicate") > 0, F.col("ultimate_loss"))
    # Fix the summation order so that the moments are bit-for-bit reproducible across runs.
    sorted_ultimates = ultimates.repartition("accident_year").sortWithinPartitions(
        "replicate"
    )
    return sorted_ultimates.groupBy("accident_year").agg(
        F.min_by("ultimate_loss", "replicate").alias("ultimate_loss"),
        F.count(resampled_loss).cast("int").alias("n_replicates"),
        F.avg(resampled_loss).alias("mean_ultimate"),
        F.stddev(resampled_loss).alias("std_ultimate"),
        F.percentile(resampled_loss, 0.05).alias("p05"),
        F.percentile(resampled_loss, 0.95).alias("p95"),
    )


def bootstrap_ultimates(
    spark: SparkSession, source: str, *, n_replicates: int = N_REPLICATES, seed: int = 0
) -> DataFrame:
    """Return each accident year's ultimate loss with its bootstrap mean, standard deviation and 90% interval."""
    book = Book.at(spark, source)
    return summarise_replicate_ultimates(
        replicate_triangles(loss_entries(book), book.calendar, n_replicates, seed)
    )
