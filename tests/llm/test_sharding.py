import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimladder.llm.queries import uniform_sharding
from claimladder.llm.sharding import (
    sample_hypergeometric,
    sample_matrix_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_df,
    build_edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)


def assert_round_robin_slots(rows, n_shards: int) -> None:
    assert to_multiset(rows, "shard", "slot") == Counter(
        (i % n_shards, i // n_shards) for i in range(len(rows))
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 0, 2, 4])
    draws = Counter(
        tuple(sample_hypergeometric(rng, sizes, 4).tolist()) for _ in range(8000)
    )
    for draw, count in draws.items():
        assert count / 8000 == pytest.approx(
            np.prod(list(map(comb, sizes, draw))) / comb(9, 4), abs=0.015
        )


@pytest.mark.parametrize("unit", [1, 10**10])
def test_separately_sampled_rows_form_matrix_with_exact_marginals(unit):
    source_sizes = np.array([9, 0, 1, 30, 5, 0, 15]) * unit
    target_sizes = np.array([20, 20, 0, 20]) * unit
    matrix = np.array(
        [
            sample_matrix_row(source_sizes, target_sizes, source, seed=3)
            for source in range(len(source_sizes))
        ]
    )
    assert matrix.min() >= 0
    assert (
        matrix.sum(axis=1).tolist() == source_sizes.tolist()
        and matrix.sum(axis=0).tolist() == target_sizes.tolist()
    )


def test_shuffle_is_uniform_despite_sorted_input_and_duplicates(spark):
    docs = spark.range(0, 30_000, 1, 7).selectExpr("if(id < 10000, 0, id) AS doc_id")
    sharded_pdf = shuffle_into_shards(docs, 3, seed=5).toPandas()
    assert sorted(zip(sharded_pdf.slot, sharded_pdf.shard)) == [
        divmod(i, 3) for i in range(30_000)
    ]
    counts = sharded_pdf.groupby(
        [sharded_pdf.doc_id // 10_000, "shard", sharded_pdf.slot // 1000]
    ).size()
    assert (
        len(counts) == 90
        and 30 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 100
    )


def test_shuffle_depends_on_seed_but_not_order_within_partitions(spark):
    docs = spark.range(0, 500, 1, 4).withColumnRenamed("id", "doc_id")
    baseline, reordered, reseeded = (
        set(shuffle_into_shards(df, 5, seed).collect())
        for df, seed in [
            (docs, 1),
            (docs.sortWithinPartitions(F.desc("doc_id")), 1),
            (docs, 2),
        ]
    )
    assert baseline == reordered and len(baseline & reseeded) < 10


def test_shard_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        spark.range(1001).repartition(F.col("id") % 50), str(tmp_path / "shards"), 2
    )
    for shard, size in enumerate([501, 500]):
        parts = sorted((tmp_path / f"shards/shard={shard}").glob("part-*"))
        assert len(parts) > 1
        assert [
            slot
            for part in parts
            for slot in pq.ParquetFile(part).read()["slot"].to_pylist()
        ] == list(range(size))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = build_edge_case_documents()
    input_df = with_conflicting_columns(create_df(spark, docs)).withColumn(
        "slot", F.lit("old")
    )
    for n_shards in (4, 50):
        result = shuffle_into_shards(input_df, n_shards).collect()
        assert to_multiset(result, "doc_id", "text") == Counter(docs)
        assert_round_robin_slots(result, n_shards)
        assert_columns_preserved(result)
    assert shuffle_into_shards(create_df(spark, []), 3).collect() == []


def test_query_shards_all_documents_in_single_exchange(spark, sample):
    result = uniform_sharding(spark, sample)
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    rows = result.collect()
    assert to_multiset(rows, "doc_id", "size") == Counter(
        (doc_id, len(text.encode()) + 8)
        for doc_id, text in read_sample_documents(sample)
    )
    assert_round_robin_slots(rows, 24)


def test_query_reports_size_checksum_and_distribution_for_edge_case_rows(
    spark, tmp_path
):
    create_df(spark, build_edge_case_documents()).write.parquet(
        str(tmp_path / "documents")
    )
    rows = uniform_sharding(spark, str(tmp_path)).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in build_edge_case_documents()
    ]
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    )
    assert (
        to_multiset(rows, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
