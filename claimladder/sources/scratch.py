"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.sources.files import create_temp_folder, unique_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = create_temp_folder(spark, f"file:{tempfile.gettempdir()}")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def scratch_folder(spark: SparkSession) -> str:
    """Return this session's folder under the checkpoint directory, for results that are discarded after the run."""
    return create_temp_folder(spark, f"{get_checkpoint_dir(spark)}/claimladder/scratch")


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint a small result so that downstream queries do not recompute its expensive lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialized(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a large result as Parquet, so that downstream queries can prune it and Spark knows its size.

    The result is read back in the given session, which defaults to the DataFrame's own.
    """
    spark = spark or frame.sparkSession
    folder = unique_path(scratch_folder(spark))
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def hash_row_position() -> Column:
    """Hash the file name and row index of each row in a `materialized` DataFrame.

    The hash distinguishes duplicate rows and is stable across task retries.
    """
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
