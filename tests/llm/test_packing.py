import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimladder.llm.bin_packing import best_fit_decreasing, lower_bound
from claimladder.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from claimladder.llm.queries import best_fit_packing
from claimladder.llm.tokens import Encoder
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_df,
    build_edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = st.sampled_from(
    [
        *"as'.,!7é×÷ßЖ中😀_ ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        " ",
        " ",
        "\x85",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
)
LENGTHS = st.lists(st.integers(1, 20), min_size=1, max_size=8)


@cache
def tokenizers_of(name: str = TOKENIZER_FILE) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def get_reference_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return tokenizers_of(name)[0].encode(text or "", add_special_tokens=False).ids


def compute_expected_pieces(docs) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        ids = [*get_reference_token_ids(text), 2]
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def count_sequences(rows, capacity: int = 1024) -> int:
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def find_min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        find_min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.characters(codec="utf-8"), max_size=14).map(
            "".join
        ),
        min_size=1,
        max_size=6,
    )
)
def test_word_deduplicating_encoder_matches_reference_tokenizer(texts):
    for name in (TOKENIZER_FILE, "word_bpe_49k.json"):
        ids, offsets = tokenizers_of(name)[1].encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            get_reference_token_ids(text, name) for text in texts
        ]


@settings(max_examples=200, deadline=None, database=None)
@given(LENGTHS, st.integers(20, 23))
def test_best_fit_matches_reference_and_lower_bound_is_valid(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(load for load in np.bincount(bin_ids, lengths) if load) == sorted(
        loads
    )
    assert (
        sum(lengths) / capacity
        <= lower_bound(np.array(lengths), capacity)
        <= find_min_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 6 + [31] * 6), 100) == 8


def test_repacking_partitions_with_optimality_gap_reduces_sequence_count(spark):
    pieces = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "200 + pmod(xxhash64(id), 500) AS length"
    )
    packing = pack(pieces, partition_pieces=100)
    rows = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert to_multiset(rows, "id", "length") == to_multiset(
        pieces.collect(), "id", "length"
    )
    assert all(
        row.lower_bound <= row.n_sequences and row.n_pieces < 250
        for row in certificates
    )
    assert count_sequences(rows) < sum(
        row.n_sequences for row in certificates if row.step == 0
    )


def test_provably_optimal_partitions_are_not_repacked(spark):
    packing = pack(
        spark.range(900).selectExpr("id", "600 AS length"), partition_pieces=100
    )
    assert {
        (row.step, row.n_sequences - row.lower_bound)
        for row in packing.certificates.collect()
    } == {(0, 0)}


def test_packing_and_assembly_preserve_edge_case_documents(spark):
    docs = build_edge_case_documents() + [
        (size, " a" * size) for size in (1022, 1023, 1024, 2047)
    ]
    packed_df = pack(
        tokenize_and_split(with_conflicting_columns(create_df(spark, docs)))
    ).pieces
    rows = packed_df.collect()
    assert to_multiset(rows, "doc_id", "piece", "start", "length", "ids") == Counter(
        compute_expected_pieces(docs)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows)
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in rows
    )


def test_handles_edge_case_lengths_conflicting_columns_and_empty_input(spark):
    pieces = create_df(
        spark, [(size,) for size in (None, 0, -1, 11, 10, 5, 5, 5)], ["length"]
    )
    rows = pack(
        with_conflicting_columns(pieces).withColumn("offset", F.lit("old")), capacity=10
    ).pieces.collect()
    assert sorted(to_multiset(rows, "sequence_id").values()) == [1] * 6 + [2]
    assert sorted(row.offset for row in rows) == [0] * 7 + [5]
    assert_columns_preserved(rows)
    assert pack(tokenize_and_split(create_df(spark, []))).pieces.collect() == []


def test_query_packs_within_one_percent_of_lower_bound(spark, sample):
    rows = best_fit_packing(spark, sample).collect()
    expected_pieces = Counter(
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(read_sample_documents(sample))
    )
    assert (
        to_multiset(rows, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected_pieces
    )
    assert count_sequences(rows) <= 1.01 * lower_bound(
        np.array([row.length for row in rows]), 1024
    )
