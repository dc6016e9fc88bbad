"""Statistical models for a book of business.

Spark aggregates the rows into model inputs whose size does not grow with the book. Fitting is therefore
cheap to iterate, and the same tables produce the same model regardless of row order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimladder.sources.schemas import LOSS_TYPES

LOSS_CLASSES = (*LOSS_TYPES, "other")


def loss_class() -> Column:
    """Return the claim's loss type, mapping null and unknown values to `other`."""
    return F.when(F.col("loss_type").isin(*LOSS_TYPES), F.col("loss_type")).otherwise(
        "other"
    )
