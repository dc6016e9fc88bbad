"""Loss ratios: ultimate losses divided by earned premium. The ratio is null if the premium is 0 or missing.

Every DataFrame broadcast in this module has one row per year.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.operators.chain_ladder import (
    latest_diagonal,
    projected_ultimate,
    with_factors,
)
from claimladder.operators.joins import null_safe_join


def loss_ratio_by_year(ultimates: DataFrame, premium: DataFrame) -> DataFrame:
    """Return the ultimate loss and loss ratio for each accident year and valuation year."""
    return ultimates.join(F.broadcast(premium), "accident_year", "left").select(
        "accident_year",
        "valuation_year",
        "latest_incurred",
        "cumulative_ldf",
        "ultimate_loss",
        F.round("earned_premium", 2).alias("earned_premium"),
        F.round(F.try_divide("ultimate_loss", "earned_premium"), 4).alias("loss_ratio"),
    )


def exposure_alignment(exposure_summary: DataFrame, ultimates: DataFrame) -> DataFrame:
    """Join regional exposure to the accident year's total ultimate loss, which must not be summed across regions."""
    yearly_ultimates = F.broadcast(ultimates.select("accident_year", "ultimate_loss"))
    joined = exposure_summary.join(yearly_ultimates, "accident_year", "left")
    return joined.withColumn(
        "loss_ratio", F.try_divide("ultimate_loss", "earned_premium")
    )


def regional_loss_ratio(
    regional_triangles: DataFrame, factors: DataFrame, exposure_summary: DataFrame
) -> DataFrame:
    """Project each region's latest incurred losses with the portfolio factors and divide by its earned premium."""
    ultimates = with_factors(
        latest_diagonal(regional_triangles, ["region"]), factors
    ).select(
        "accident_year",
        "region",
        F.col("incurred_amount").alias("latest_incurred"),
        projected_ultimate().alias("ultimate_loss"),
    )
    premium = exposure_summary.select("accident_year", "region", "earned_premium")
    joined = null_safe_join(premium, ultimates, ["accident_year", "region"])
    return joined.withColumn(
        "loss_ratio", F.try_divide("ultimate_loss", "earned_premium")
    )
