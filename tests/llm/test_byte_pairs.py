"""Test byte-pair encoding against tiktoken and a naive reference. All texts and small vocabularies are synthetic."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from claimladder.llm import byte_pairs, queries
from claimladder.llm.rank_queue import RankQueue, merge_pairs
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_df,
    build_edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.parse_ranks(
        Path(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE).read_bytes()
    )


@pytest.fixture(scope="module")
def ids_of(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


def test_queue_orders_by_rank_then_position():
    rng, queue = random.Random(1), RankQueue(200_000)
    entries = [
        (rng.choice([0, 255, 256, 199_999, rng.randrange(200_000)]), pos)
        for pos in range(2000)
    ]
    for entry in rng.sample(entries, len(entries)):
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)
    assert not list(queue.drain())


def test_merge_pairs_matches_reference_when_merges_create_lower_ranked_pairs():
    rng = random.Random(2)
    for _ in range(200):
        tokens = list(
            {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(20)}
            | {b"a", b"b"}
        )
        ranks = dict(zip(sorted(tokens), rng.sample(range(900), len(tokens))))
        queue = RankQueue(900)
        for size in (0, 1, 2, 7, 60):
            piece = bytes(rng.choices(b"aab", k=size))
            assert merge_pairs(piece, ranks, queue) == reference_bpe_merge(piece, ranks)


def test_encodes_arbitrary_characters_and_long_pre_tokens_with_bounded_cache(
    ranks, ids_of, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED", 50)
    rng = random.Random(3)
    encoder = byte_pairs.BytePairEncoder(ranks)
    fragments = [
        *"ab'sS1٣½ \n\t\r\x00\x1c\x85\xa0 ​́é字😀.",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        "".join(rng.choices("etaoinsh", k=30_000)),
        " " * 20_000 + "x",
        "=" * 20_001,
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        ids_of(text) for text in texts
    ]
    assert len(encoder) <= 50


def test_round_trip_preserves_edge_case_rows_and_conflicting_columns(spark, ids_of):
    docs = build_edge_case_documents()
    docs_df = with_conflicting_columns(create_df(spark, docs)).selectExpr(
        "*", "'old' AS ids", "0 AS decoded"
    )
    result = byte_pairs.decode(byte_pairs.encode(docs_df)).collect()
    assert to_multiset(result, "doc_id", "text") == Counter(docs)
    assert all(row.decoded == (row.text or "").encode() for row in result)
    assert all(row.ids == ids_of(row.text or "") for row in result if row.doc_id != 18)
    assert_columns_preserved(result)


def test_empty_input_null_ids_invalid_utf8_and_unknown_ids(spark):
    assert byte_pairs.decode(byte_pairs.encode(create_df(spark, []))).collect() == []
    assert (
        byte_pairs.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"))
        .first()
        .decoded
        == b""
    )
    invalid_utf8_df = byte_pairs.decode(
        byte_pairs.encode(spark.sql("SELECT string(X'61FF') AS text"))
    )
    assert invalid_utf8_df.first().decoded == "a�".encode()
    for unknown_id in ("50256", "-1", "NULL"):
        with pytest.raises(Exception, match="has no id"):
            byte_pairs.decode(
                spark.sql(f"SELECT array(1, {unknown_id}) AS ids")
            ).collect()


def test_vocabulary_must_contain_all_single_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        byte_pairs.parse_ranks(b"YQ== 0\n")


def test_round_trip_report_on_sample_corpus(spark, sample, ids_of):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, text or "", ids_of(text or ""))
        for doc_id, text in read_sample_documents(sample)
    ]
    expected = [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in encoded
    ]
    report_df = queries.byte_pair_round_trip(spark, sample)
    assert to_multiset(report_df.collect(), *report_df.columns) == Counter(expected)
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
