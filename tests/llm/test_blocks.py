import pyarrow as pa

from claimladder.llm.blocks import (
    MAX_BLOCK_BYTES,
    MIN_BLOCK_BYTES,
    DocumentBlocks,
    compute_block_size,
)
from tests.llm.corpora import create_df, generate_text


def test_block_size_scales_with_corpus_size_within_bounds():
    assert compute_block_size(0) == compute_block_size(50 * 10**9) == MIN_BLOCK_BYTES
    assert (
        compute_block_size(4 * 10**12) // 2
        == compute_block_size(10**12)
        > MIN_BLOCK_BYTES
    )
    assert compute_block_size(10**15) == MAX_BLOCK_BYTES


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    docs = [(None, generate_text(0, 20))] * 1000 + [
        (doc_id, generate_text(doc_id, 20)) for doc_id in range(2000)
    ]
    blocks = DocumentBlocks(create_df(spark, docs), block_bytes=20_000)
    sizes = [
        row.size
        for row in blocks.map(
            lambda block: pa.table({"size": [len(block)]}), "size long"
        ).collect()
    ]
    assert sum(sizes) == len(docs)
    assert max(sizes) < 2 * len(docs) / blocks.count
