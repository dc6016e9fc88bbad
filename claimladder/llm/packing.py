"""Pack tokenized documents into as few fixed-length training sequences as possible, splitting only oversized ones.

Pieces are sorted by length within each input partition and distributed round-robin to partitions of bounded size, each
packed with best-fit decreasing. A partition whose sequence count meets its lower bound is certified optimal. The others
keep their full sequences, then reshuffle and repack the rest. Packing uses only lengths, never token ids.
"""

import math
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.llm.bin_packing import best_fit_decreasing, lower_bound
from claimladder.llm.documents import (
    get_shuffle_partitions,
    unused_column_name,
    text_or_empty,
)
from claimladder.llm.tasks import (
    SLICE_BYTES,
    binary_array,
    slice_by_bytes,
    prepare_session,
)
from claimladder.llm.tokens import Encoder
from claimladder.llm.words import counts_to_bounds, segment_ids
from claimladder.operators.joins import union_by_name
from claimladder.sources.scratch import materialized

CAPACITY = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_PER_PARTITION = 50_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_open boolean,"
    " partition int, n_sequences long, lower_bound long, n_saved long"
)


class PackingResult(NamedTuple):
    """`pieces` holds the packed rows; `certificates` holds `n_sequences` and `lower_bound` per partition and `step`."""

    pieces: DataFrame
    certificates: DataFrame


def _tokenize_and_split_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            token_ids, bounds = encoder.encode(batch["text"][row_slice])
            token_ids = np.insert(token_ids, bounds[1:], end_id).astype(
                "<u4", copy=False
            )
            n_tokens = np.diff(bounds) + 1
            piece_bounds = counts_to_bounds(-(-n_tokens // capacity))
            doc_indices = segment_ids(piece_bounds)
            piece_indices = np.arange(piece_bounds[-1])
            ends = (
                n_tokens[doc_indices]
                - (piece_bounds[doc_indices + 1] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": (piece_indices - piece_bounds[doc_indices]).astype(
                        np.int32
                    ),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(counts_to_bounds(lengths), token_ids),
                }
            )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Only a document's first piece can be shorter than `capacity`. The tokenizer defaults
    to `$TOKENIZER_DIR/byte_bpe_50k.json` and is broadcast, so executors do not need the file.

    Null or empty text yields only `end_id`, and texts are never truncated. Rows are split independently, so ids may
    be null or duplicated. Empty input returns an empty result. Other columns are dropped.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_and_split_batches, tokenizer_json, capacity, end_id),
        _PIECES_SCHEMA,
    )


def _repack(
    placements: DataFrame, n_partitions: int, capacity: int, step: int
) -> DataFrame:
    """Repartition by sequence and repack each partition, keeping the new packing only if it uses fewer sequences."""

    def repack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        item_ids, lengths, sequence_ids, offsets = (
            column.to_numpy() for column in table.columns[:4]
        )
        first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        n_saved = len(np.unique(sequence_ids)) - len(np.unique(first_item_indices))
        if n_saved > 0:
            sequence_ids = item_ids[first_item_indices]
            offsets = new_offsets
        sequence_indices = np.unique(sequence_ids, return_inverse=True)[1]
        sequence_lengths = np.bincount(sequence_indices, lengths)
        min_sequences = lower_bound(lengths, capacity)
        is_open = (sequence_lengths < capacity)[sequence_indices] & (
            len(sequence_lengths) > min_sequences
        )
        columns = {
            "item": item_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "is_open": is_open,
        }
        stats = {
            "n_sequences": len(sequence_lengths),
            "lower_bound": min_sequences,
            "n_saved": max(n_saved, 0),
        }
        stats_columns = {
            name: np.full(len(item_ids), value) for name, value in stats.items()
        }
        return pa.table(columns | {"partition": table["partition"]} | stats_columns)

    # Sequence ids are item ids, which increase with length within an input partition and hold its id in the high bits.
    start_partition = F.pmod(
        F.xxhash64(F.lit(step), F.shiftright("sequence_id", 33)), F.lit(n_partitions)
    )
    partition = (
        ((F.col("sequence_id") + start_partition) % n_partitions)
        .cast("int")
        .alias("partition")
    )
    return (
        placements.select("item", "length", "sequence_id", "offset", partition)
        .repartitionById(
            min(n_partitions, get_shuffle_partitions(placements)), "partition"
        )
        .groupBy("partition")
        .applyInArrow(repack_partition, _PLACEMENTS_SCHEMA)
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PIECES_PER_PARTITION,
) -> PackingResult:
    """Bin-pack rows by `length`, adding `sequence_id` and `offset` (contiguous from 0).

    Repacking stops when every partition is certified optimal, only one partition remains, or a step saves no sequences.

    Every row is placed separately, including duplicates, and ties in length follow input order. A row whose length
    is null, below 1 or above `capacity` gets its own sequence. Empty input returns an empty result. Other columns
    pass through, including nulls, but existing `sequence_id` and `offset` columns are overwritten.
    """
    item_col = unused_column_name(pieces, "item")
    sorted_pieces = pieces.drop("sequence_id", "offset").sortWithinPartitions("length")
    indexed = materialized(
        sorted_pieces.withColumn(item_col, F.monotonically_increasing_id())
    )
    singletons = indexed.withColumns(
        {"sequence_id": F.col(item_col), "offset": F.lit(0).cast("long")}
    )
    is_packable = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))

    pending = singletons.filter(is_packable).select(
        F.col(item_col).alias("item"),
        F.col("length").cast("long"),
        "sequence_id",
        "offset",
    )
    n_pending, step_dfs = pending.count(), []
    while True:
        n_partitions = max(math.ceil(n_pending / partition_pieces), 1)
        step_dfs.append(
            materialized(_repack(pending, n_partitions, capacity, len(step_dfs)))
        )
        pending = step_dfs[-1].filter("is_open")
        if n_partitions == 1:
            break
        n_pending, n_saved = (
            step_dfs[-1].agg(F.count_if("is_open"), F.max("n_saved")).first()
        )
        if not (n_pending and n_saved):
            break

    placements = union_by_name(
        [*(df.filter("NOT is_open") for df in step_dfs[:-1]), step_dfs[-1]]
    )
    packed = indexed.filter(is_packable).join(
        placements.select(F.col("item").alias(item_col), "sequence_id", "offset"),
        item_col,
    )
    certificates = (
        union_by_name(
            df.withColumn("step", F.lit(step)) for step, df in enumerate(step_dfs)
        )
        .groupBy("step", "partition", "n_sequences", "lower_bound")
        .agg(F.count("*").alias("n_pieces"))
    )
    return PackingResult(
        singletons.filter(~is_packable).unionByName(packed).drop(item_col), certificates
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its unpadded token `ids` and its pieces' `doc_ids` and `offsets`.

    Null and duplicate document ids are preserved. Empty input returns an empty result. Other columns are dropped.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_tokens: F.concat(acc, piece_tokens)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
