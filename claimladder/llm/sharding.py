"""Shuffle a corpus uniformly into shards of exact sizes, with one exchange and no global sort.

In a uniform permutation, the row counts sent from each input partition to each output segment follow a multivariate
hypergeometric distribution. Once this communication matrix is sampled, each partition permutes its rows and routes
them according to those counts, and each segment permutes the rows it receives. Shards are split into segments so that
task size does not grow with shard size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.functions import integer_divide
from claimladder.llm.documents import get_shuffle_partitions, unused_column_name
from claimladder.llm.tasks import prepare_session


def sample_hypergeometric(
    rng: np.random.Generator, sizes: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw `n_samples` items without replacement and return the number drawn from each group.

    NumPy's built-in sampler is limited to a billion items. Bernoulli sampling gives a uniform subset of approximately
    the right size, and removing or adding uniformly chosen items corrects the size while preserving uniformity.
    """
    if not n_samples:
        return np.zeros_like(sizes)
    counts = rng.binomial(sizes, n_samples / sizes.sum())
    excess = counts.sum() - n_samples
    pool_sizes = counts if excess > 0 else sizes - counts
    indices = rng.choice(pool_sizes.sum(), abs(excess), replace=False)
    return counts - np.sign(excess) * np.bincount(
        np.searchsorted(pool_sizes.cumsum(), indices, "right"), minlength=len(sizes)
    )


def sample_matrix_row(
    row_sums: np.ndarray, col_sums: np.ndarray, row_index: int, seed: int
) -> np.ndarray:
    """Sample one row of a random matrix with the given row and column sums.

    The row range is bisected repeatedly, and each split is seeded by its position in the resulting tree. All tasks
    therefore sample from the same matrix without coordinating or materializing it.
    """
    low, high = 0, len(row_sums)
    while high - low > 1:
        middle = (low + high) // 2
        lower_sums = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            col_sums,
            row_sums[low:middle].sum(),
        )
        low, high, col_sums = (
            (low, middle, lower_sums)
            if row_index < middle
            else (middle, high, col_sums - lower_sums)
        )
    return col_sums


def _pin_partitions(df: DataFrame) -> DataFrame:
    """Return the same rows with fixed partitioning, which Spark would otherwise replan for each job."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _assign_segment(
    docs: DataFrame, partition_sizes: np.ndarray, segment_sizes: np.ndarray, seed: int
) -> Column:
    prepare_session(docs.sparkSession)
    broadcast_sizes = docs.sparkSession.sparkContext.broadcast(
        (partition_sizes, segment_sizes)
    )

    @F.arrow_udf("int")
    def sample_segment_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remaining_ids = None
        for batch in batches:
            if remaining_ids is None:
                partition_id = batch[0].as_py()
                counts = sample_matrix_row(*broadcast_sizes.value, partition_id, seed)
                segment_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                remaining_ids = np.random.default_rng(
                    [seed, partition_id, partition_id + 1]
                ).permutation(segment_ids)
            yield pa.array(remaining_ids[: len(batch)])
            remaining_ids = remaining_ids[len(batch) :]
        if remaining_ids is not None and len(remaining_ids):
            raise RuntimeError("The input changed after its rows were counted.")

    return sample_segment_ids.asNondeterministic()(F.spark_partition_id())


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows, adding a zero-based `shard` id and a `slot` (contiguous, zero-based position within the shard).

    Every permutation is equally likely. Shard row counts differ by at most one, with larger shards first. The result
    is deterministic for a given seed and input partitioning, regardless of row order within partitions. The output is
    partitioned and ordered by shard and slot.

    Values are treated as opaque: nulls, empty or long texts and duplicate rows are assigned individually, like any
    other row. With fewer rows than shards, the last shards are empty. Empty input returns an empty result. All columns
    pass through, except that existing `shard` and `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = _pin_partitions(docs.drop("shard", "slot"))
    row_counts = dict(docs.groupBy(F.spark_partition_id()).count().collect())
    partition_sizes = np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    segments_per_shard = math.ceil(
        max(len(row_counts), get_shuffle_partitions(docs)) / n_shards
    )
    min_shard_size, n_larger_shards = divmod(int(partition_sizes.sum()), n_shards)
    shard_sizes = min_shard_size + (np.arange(n_shards) < n_larger_shards)
    segment_sizes = np.diff(
        np.outer(shard_sizes, np.arange(segments_per_shard + 1)) // segments_per_shard
    ).ravel()

    segment_col = unused_column_name(docs, "segment")
    sort_key_col = unused_column_name(docs, "draw")
    # Sort by content hash first so that segment assignment is deterministic across task retries.
    sorted_docs = docs.withColumn(
        sort_key_col, F.xxhash64(F.struct("*").cast("string"))
    ).sortWithinPartitions(sort_key_col)
    assigned_docs = sorted_docs.withColumns(
        {
            segment_col: _assign_segment(docs, partition_sizes, segment_sizes, seed),
            sort_key_col: F.xxhash64(F.lit(seed), F.monotonically_increasing_id()),
        }
    )
    shard = integer_divide(segment_col, segments_per_shard)
    shard_size = F.lit(min_shard_size) + (shard < n_larger_shards).cast("long")
    first_slot = integer_divide(
        shard_size * (F.col(segment_col) % segments_per_shard), segments_per_shard
    )
    slot = (
        first_slot
        + F.row_number().over(Window.partitionBy(segment_col).orderBy(sort_key_col))
        - 1
    )
    repartitioned_docs = assigned_docs.repartitionById(len(segment_sizes), segment_col)
    return repartitioned_docs.withColumns(
        {"shard": shard.cast("int"), "slot": slot}
    ).drop(segment_col, sort_key_col)


def write_shards(
    docs: DataFrame, output_path: str, n_shards: int, seed: int = 0
) -> None:
    """Shuffle rows and write them to a new Parquet directory partitioned by shard.

    Reading a shard's files in filename order yields rows in slot order. Edge cases are handled as in
    `shuffle_into_shards`. Empty shards have no partition directory.
    """
    sharded_docs = shuffle_into_shards(docs, n_shards, seed)
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path)
