"""Tune partition sizes to the source data, so that larger datasets get more tasks rather than larger ones.

Spark sizes scan and shuffle partitions by compressed bytes. A snapshot row takes about eight bytes compressed, but 20x
that in a hash table or sort, so the defaults let a task grow to over ten million rows and several gigabytes.
"""

from contextlib import AbstractContextManager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from claimladder.session import set_conf_if_unset, overridden
from claimladder.sources.scratch import materialized

SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 8 << 20
MAX_PARTITIONS = 50_000

_SCAN_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AUTO_PARTITIONS_CONF = "claimladder.sizing.partitions"
_LARGEST_SOURCE_CONF = "claimladder.sizing.largestSource"

_lock = Lock()


def tune_partitions_for_source(source: DataFrame) -> None:
    """Tune the session's partition settings for a source. No-op if it fits in one task or its size is unknown."""
    n_bytes = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        n_bytes
        < source.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    ):
        _tune_partitions(source.sparkSession, n_bytes)


def copy_partition_sizing(spark: SparkSession, model: SparkSession) -> None:
    """Tune `spark` for the largest source read by the `model` session, as new sessions do not inherit its settings."""
    _tune_partitions(spark, int(model.conf.get(_LARGEST_SOURCE_CONF, "0")))


def limit_partition_sizes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes for memory-intensive steps. The user's settings are restored on exit."""
    return overridden(
        spark, {key: min(sizes) for key, sizes in _get_configured_sizes(spark).items()}
    )


def materialize_if_oversized(df: DataFrame) -> DataFrame:
    """Materialize `df` with capped partition sizes if a large source would exceed them; otherwise leave it lazy."""
    spark = df.sparkSession
    if spark.conf.get(_LARGEST_SOURCE_CONF, None) and any(
        size > limit for size, limit in _get_configured_sizes(spark).values()
    ):
        with limit_partition_sizes(spark):
            return materialized(df)
    return df


def _get_configured_sizes(spark: SparkSession) -> dict[str, tuple[int, int]]:
    """Return (configured size, limit) in bytes for each partition size config that is set in the session."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    limits = {_SCAN_SIZE_CONF: SCAN_BYTES, _SHUFFLE_SIZE_CONF: SHUFFLE_BYTES}
    return {
        key: (parse_bytes(size), limit)
        for key, limit in limits.items()
        if (size := spark.conf.get(key, None))
    }


def _tune_partitions(spark: SparkSession, n_bytes: int) -> None:
    """Tune partition settings for a source of `n_bytes`, without overriding any that the user has set."""
    with _lock:
        if n_bytes <= max(SCAN_BYTES, int(spark.conf.get(_LARGEST_SOURCE_CONF, "0"))):
            return
        spark.conf.set(_LARGEST_SOURCE_CONF, str(n_bytes))
        set_conf_if_unset(spark, _SCAN_SIZE_CONF, SCAN_BYTES)
        set_conf_if_unset(spark, _SHUFFLE_SIZE_CONF, SHUFFLE_BYTES)
        # Use a shuffled hash join when one side's partitions are this small, to avoid sorting the other side.
        set_conf_if_unset(
            spark,
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
            SHUFFLE_BYTES,
        )
        # AQE coalesces an aggregation's partitions but does not split them, so start at half the target size.
        target_partitions = min(2 * n_bytes // SHUFFLE_BYTES, MAX_PARTITIONS)
        is_auto_tuned = spark.conf.get(
            _INITIAL_PARTITIONS_CONF, None
        ) == spark.conf.get(_AUTO_PARTITIONS_CONF, None)
        if is_auto_tuned and target_partitions > int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_INITIAL_PARTITIONS_CONF, target_partitions)
            spark.conf.set(_AUTO_PARTITIONS_CONF, target_partitions)
