"""Byte-level BPE encoding and decoding using a ranks file. Neither requires a shuffle."""

import base64
import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.llm.rank_queue import RankQueue, merge_pairs
from claimladder.llm.tasks import (
    binary_array,
    concat_bytes,
    list_array,
    make_text_udf,
    prepare_session,
)
from claimladder.llm.tokens import safe_split_mask
from claimladder.llm.words import counts_to_bounds

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Matches a pre-token: a contraction, a run of letters, digits or symbols with an optional leading space, or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each Python worker caches the ids of up to this many short pre-tokens, which takes about 100 MB.
MAX_REMEMBERED = 600_000
_MAX_CACHED_LENGTH = 32


def parse_ranks(definition: bytes) -> dict[bytes, int]:
    """Parse lines that each hold a Base64-encoded token and its rank, which is also its token id."""
    entries = (line.split() for line in definition.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if len(set(ranks.values())) < len(ranks) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "A byte-level vocabulary needs all 256 single bytes, and a rank of its own for every token."
        )
    return ranks


class BytePairEncoder(dict):
    """Maps a pre-token to its packed token ids, running BPE merges only on a cache miss.

    Frequent pre-tokens appear early, so the newest entries are evicted first.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self._ranks = ranks
        self._split = regex.compile(pattern)
        if self._split.groups:
            raise ValueError("The split pattern must not capture groups.")
        self._queue = RankQueue(max(ranks.values()) + 1)

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array(
            "i", merge_pairs(piece.encode(), self._ranks, self._queue)
        ).tobytes()
        if len(self) >= MAX_REMEMBERED:
            for _ in range(1 + MAX_REMEMBERED // 8):
                self.popitem()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self[piece] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, processing each distinct segment only once.

        With the default pattern, texts are first split into segments at guaranteed match boundaries.
        """
        buffer, text_bounds = concat_bytes(texts)
        data = buffer.to_pybytes()
        is_default_pattern = self._split.pattern == SPLIT_PATTERN
        split_offsets = (
            np.flatnonzero(safe_split_mask(data, text_bounds))
            if is_default_pattern
            else np.unique(text_bounds)
        )
        segments = binary_array(
            split_offsets, np.frombuffer(data, np.uint8)
        ).dictionary_encode()
        packed_ids = [
            (is_default_pattern and self.get(text))
            or b"".join(map(self.__getitem__, self._split.findall(text)))
            for text in (
                segment.decode(errors="replace")
                for segment in segments.dictionary.to_numpy(zero_copy_only=False)
            )
        ]
        ids, offsets = concat_bytes(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices)
        )
        return list_array(
            offsets[np.searchsorted(split_offsets, text_bounds)] // 4,
            np.frombuffer(ids, np.int32),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(parse_ranks(definition), pattern)


@lru_cache(maxsize=1)
def _get_token_bytes(definition: bytes) -> pa.Array:
    """Return the token bytes indexed by id, with nulls for unused ids."""
    tokens = {rank: token for token, rank in parse_ranks(definition).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _broadcast_ranks(spark: SparkSession, ranks_path: str | None) -> Broadcast:
    """Validate and broadcast the ranks file. Its size depends only on the vocabulary, not on the corpus."""
    definition = Path(
        ranks_path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    ).read_bytes()
    parse_ranks(definition)
    return spark.sparkContext.broadcast(definition)


def encode(
    docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the token `ids` of each full text. Each match of `pattern` is encoded separately, with no special tokens.

    The ranks are read from a local file, by default `RANKS_FILE` in the `TOKENIZER_DIR` directory. Null and empty texts
    have no ids, and invalid UTF-8 bytes are replaced with U+FFFD. Texts and pre-tokens may be of any length. Only
    `text` is read, so null document ids and duplicate rows pass through, and empty input gives empty output.
    """
    ranks_broadcast = _broadcast_ranks(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        try:
            return _get_encoder(ranks_broadcast.value, pattern).encode(texts)
        except BaseException:
            # An interrupted merge leaves stale positions in the queue, which must not leak into the worker's next task.
            _get_encoder.cache_clear()
            raise

    return docs.withColumn(
        "ids", make_text_udf(docs.sparkSession, encode_batch, "array<int>")
    )


def decode(rows: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column, which is binary because a text fragment may end mid-character.

    Null or empty `ids` decode to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    prepare_session(rows.sparkSession)
    ranks_broadcast = _broadcast_ranks(rows.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocab = _get_token_bytes(ranks_broadcast.value)
        ids = id_lists.flatten()
        tokens = vocab.take(
            pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab))), ids, None
            )
        )
        if tokens.null_count:
            raise ValueError(
                f"The vocabulary has no id {ids.filter(tokens.is_null())[0]}."
            )
        data, offsets = concat_bytes(tokens)
        return binary_array(
            offsets[counts_to_bounds(id_lists.value_lengths().fill_null(0))],
            np.frombuffer(data, np.uint8),
        )

    return rows.withColumn("decoded", decode_batch("ids"))
