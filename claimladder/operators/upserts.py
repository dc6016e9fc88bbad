"""Upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimladder.operators.joins import lookup_join
from claimladder.sources.scratch import materialized


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` for each key.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def signed_changes(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changelog produced by upserting `updates` into `target` in batch order.

    `sign` is 1 for inserted rows and -1 for replaced rows. `batch_month` identifies the batch that made the change.
    """
    key_window = Window.partitionBy(*keys).orderBy("batch_month")
    versions = materialized(
        latest_per_key(updates, [*keys, "batch_month"], "delivery_id").withColumns(
            {
                "_replaced_in": F.lead("batch_month").over(key_window),
                "_is_first": F.row_number().over(key_window) == 1,
            }
        )
    )
    data_cols = [name for name in target.columns if name != "batch_month"]
    first_updates = versions.filter("_is_first").select(*keys, "batch_month")
    replaced = lookup_join(
        target.select(*data_cols), first_updates, keys, spread_by=data_cols, how="inner"
    )
    changes = versions.selectExpr(
        *data_cols, "stack(2, batch_month, 1, _replaced_in, -1) AS (batch_month, sign)"
    )
    return changes.filter("batch_month IS NOT NULL").unionByName(
        replaced.withColumn("sign", F.lit(-1))
    )
