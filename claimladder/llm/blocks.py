"""Look up every word n-gram of a corpus in a corpus-wide index, shuffling only a few bytes per n-gram.

A join with one row per n-gram would shuffle ten times the size of the text. Instead, documents are grouped into
blocks. Each block pre-aggregates its keys and sends them, packed into arrays, to the index partitions that own them.
Each partition returns one value per key, in the same order. A hot key that occurs in every document is therefore
sent only once per block, and neither ids nor positions are shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimladder.llm.documents import get_shuffle_partitions
from claimladder.llm.tasks import binary_array, concat_bytes, prepare_session
from claimladder.operators.joins import union_by_name
from claimladder.sources.scratch import materialized, hash_row_position

# A task needs about twenty times its block's size in memory.
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20

# Target bytes of text whose keys are packed into one shuffle row, to amortize the per-row overhead.
_PACKED_BYTES = 200
_ROW_BYTES = 64


def compute_block_size(corpus_bytes: int) -> int:
    """Return a block size in bytes that grows with the square root of the corpus size, within fixed limits.

    Every block sends a row to every index partition, so this scaling keeps the shuffle rows full.
    """
    return min(
        max(math.isqrt(corpus_bytes * _PACKED_BYTES), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )


def _sizes(rows: DataFrame) -> tuple[int, int]:
    """Return the total bytes of all rows and the maximum bytes added by the duplicates of any one row."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    group_sizes = rows.groupBy(F.xxhash64("doc_id", "text")).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "sum(total)", "max(total - one)"
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


class DocumentBlocks:
    """Rows grouped into blocks by a hash of `doc_id` and `text`, so that a retried task sees the same block.

    If the duplicates of one row would overflow a block, the rows are materialized and grouped by their stored
    position instead. `block_bytes` defaults to a value derived from the corpus size.
    """

    def __init__(self, rows: DataFrame, block_bytes: int | None = None):
        prepare_session(rows.sparkSession)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        total_bytes, max_duplicate_bytes = _sizes(rows)
        block_bytes = block_bytes or compute_block_size(total_bytes)
        self._tasks = max(
            min(math.ceil(total_bytes / block_bytes), get_shuffle_partitions(rows)),
            cores,
        )
        self.count = self._tasks * max(
            math.ceil(total_bytes / block_bytes / self._tasks), 1
        )
        row_hash = F.xxhash64("doc_id", "text")
        if max_duplicate_bytes > block_bytes:
            rows = materialized(rows)
            row_hash = hash_row_position()
        block_id = F.pmod(row_hash, F.lit(self.count)).cast("int")
        self._numbered = rows.withColumn("block", block_id)
        self._rows = self._numbered.repartitionById(self._tasks, "block")

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        lookups: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Call `func(block, *buffers)` on each block, passing its values from each `look_up` result as a buffer."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)
        n_lookups = len(lookups)

        def apply_to_block(block: pa.Table) -> pa.Table:
            return func(block).cast(arrow_schema)

        def apply_with_lookups(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("part")
            values = [
                responses.filter(pc.field("number") == index)["values"]
                for index in range(n_lookups)
            ]
            return func(block, *(concat_bytes(value)[0] for value in values)).cast(
                arrow_schema
            )

        if not lookups:
            return self._rows.groupBy("block").applyInArrow(apply_to_block, schema)
        indexed_lookups = union_by_name(
            lookup.withColumn("number", F.lit(index))
            for index, lookup in enumerate(lookups)
        )
        responses = indexed_lookups.repartitionById(self._tasks, "sender").groupBy(
            "sender"
        )
        return (
            self._rows.groupBy("block")
            .cogroup(responses)
            .applyInArrow(apply_with_lookups, schema)
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, Iterator[pa.Array]], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call `func(block, batches)` on each block, with the `visitor` values of the messages for that `block`.

        The values are streamed in batches, so a block can receive any number of them. `func` must consume all batches.
        """
        arrow_schema = to_arrow_schema(schema := schema.toNullable())

        def split_into_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                run_keys = 2 * batch["block"].to_numpy() + batch[
                    "visitor"
                ].is_valid().to_numpy(zero_copy_only=False)
                starts = np.flatnonzero(np.diff(run_keys, prepend=-1))
                yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block_runs in groupby(
                split_into_runs(batches), key=lambda run: run["block"][0].as_py()
            ):
                doc_batches = []
                while (run := next(block_runs, None)) and run["visitor"].null_count:
                    doc_batches.append(run)
                message_batches = (
                    batch["visitor"] for batch in chain([run], block_runs) if batch
                )
                yield from func(
                    pa.Table.from_batches(doc_batches), message_batches
                ).cast(arrow_schema).to_batches()

        combined = union_by_name([self._numbered, messages]).repartitionById(
            self._tasks, "block"
        )
        return combined.sortWithinPartitions(
            "block", F.isnotnull("visitor")
        ).mapInArrow(process_partition, schema)

    def look_up(
        self,
        build_entries: Callable[..., Sequence[np.ndarray]],
        dtypes: Sequence[type],
        compute_values: Callable[..., np.ndarray],
        lookups: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Compute one value for each entry of each block, using the entries of all blocks.

        `build_entries(block, *buffers)` returns ascending 64-bit hashes, whose high bits determine each entry's
        partition, followed by one array per type in `dtypes`. Only those arrays are shuffled. `compute_values(*arrays)`
        receives all entries of a partition. Neither function may depend on the row order within a block.
        """
        n_partitions = self.count
        fields = [f"field{index}" for index in range(len(dtypes))]

        def build_requests(block: pa.Table, *buffers: pa.Buffer) -> pa.Table:
            hashes, *arrays = build_entries(block, *buffers)
            partition_ids = (((hashes >> 32) * np.uint64(n_partitions)) >> 32).astype(
                np.int32
            )
            bounds = np.r_[
                np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)
            ]
            packed = [
                binary_array(bounds, array.astype(dtype))
                for array, dtype in zip(arrays, dtypes)
            ]
            sender = np.full(len(bounds) - 1, block["block"][0].as_py())
            return pa.table(
                [partition_ids[bounds[:-1]], sender, *packed],
                ["part", "sender", *fields],
            )

        def build_responses(partition: pa.Table) -> pa.Table:
            packed = [concat_bytes(partition[field]) for field in fields]
            arrays = [
                np.frombuffer(data, dtype) for (data, _), dtype in zip(packed, dtypes)
            ]
            values = binary_array(
                packed[0][1] // arrays[0].itemsize, compute_values(*arrays)
            )
            return partition.select(["part", "sender"]).append_column("values", values)

        requests = self.map(
            build_requests,
            ", ".join(
                ["part int, sender int", *(f"{field} binary" for field in fields)]
            ),
            lookups,
        )
        partitions = requests.repartitionById(self._tasks, "part").groupBy("part")
        return partitions.applyInArrow(
            build_responses, "part int, sender int, values binary"
        )
