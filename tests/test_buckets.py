"""Tests for large tables: size-based bucketing, reads without a shuffle or sort, and monthly partition pruning."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimladder.jobs import closing, restating
from claimladder.sources import buckets
from claimladder.sources.warehouse import Warehouse
from tests.books import day, list_months, build_worked_example, write_book
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    get_executed_plan,
)

KEYS = ["id", "day"]


def above_history(frame) -> str:
    """Return the part of the executed plan above the bucketed history scan."""
    plan_above_scan, bucketed, _ = get_executed_plan(frame).partition("Bucketed: true")
    assert bucketed
    return plan_above_scan


def get_scanned_months(frame) -> set[int]:
    (filters,) = re.findall(
        r"Bucketed: .*?PartitionFilters: \[(.*?)\]", get_executed_plan(frame)
    )
    return set(map(int, re.findall(r"(?<![#\d])20\d{4}\b", filters)))


@pytest.fixture
def snapshots(large_spark, monkeypatch):
    """Return 3,000 rows over six months (a third on one hot key, a fifth with null keys) and two upsert batches."""
    monkeypatch.setattr(buckets, "ROWS_PER_FILE", 600)
    large_spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    id_expr = "CASE WHEN id < 1000 THEN 0 WHEN id >= 1600 THEN id END"
    day_expr = "add_months(DATE '2024-01-15', int(id % 6)) AS day"
    base_df = (
        large_spark.range(3000)
        .selectExpr(f"{id_expr} AS id")
        .selectExpr("id", day_expr, "0 AS batch")
    )
    batches = [
        f"VALUES (0L), (2000L), ({2999 + batch_id}L) AS t (id)" for batch_id in (1, 2)
    ]
    return base_df, [
        large_spark.sql(f"SELECT id, {day_expr}, {batch_id} AS batch FROM {values}")
        for batch_id, values in enumerate(batches, 1)
    ]


@pytest.mark.parametrize(
    ("month_of", "join"), [(None, "SortMergeJoin"), ("day", "ShuffledHashJoin")]
)
def test_reads_bucketed_history_without_shuffle_or_sort(
    large_spark, snapshots, target, month_of, join
):
    base_df, batches = snapshots
    with Warehouse(large_spark, target).draft() as draft:
        draft.replace("rows", base_df, KEYS, month_of)
        for batch in batches:
            draft.upsert("rows", batch, KEYS)
    keys_df = base_df.filter("id IN (0, 2000, 2001)").select(*KEYS)
    full_df = draft.read("rows")
    filtered_df = draft.read("rows", keys=keys_df)
    for plan in map(above_history, (full_df, filtered_df)):
        assert join in plan and not re.search(r"Exchange|Sort \[", plan)
    expected = (
        base_df.filter("id IS NULL OR id NOT IN (0, 2000)")
        .union(batches[0].filter("id = 3000"))
        .union(batches[1])
    )
    assert_same_rows(full_df, expected)
    assert_same_rows(large_spark.sql(draft.sql("rows")), expected)
    assert_same_rows(filtered_df.select("id", "batch"), [(0, 2), (2000, 2), (2001, 0)])

    history_dir = Path(draft.folders("rows")[0].removeprefix("file:"))
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in history_dir.glob("sorted/**/*.parquet")
    ]
    assert draft.tables["rows"]["layout"]["count"] == 5 and len(ids_per_file) == (
        30 if month_of else 5
    )
    assert sum(map(len, ids_per_file)) == 1400 and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_prunes_month_partitions_and_uses_sort_merge_join_for_large_upserts(
    large_spark, snapshots, target, monkeypatch
):
    base_df, batches = snapshots
    with Warehouse(large_spark, target).draft() as draft:
        draft.replace("rows", base_df, KEYS, "day")
        draft.upsert("rows", batches[0], KEYS)
    assert get_scanned_months(
        draft.read("rows", months=[day("2024-02-01"), day("2030-01-01")])
    ) == {202402}
    assert get_scanned_months(draft.read("rows", keys=batches[1].select(*KEYS))) == {
        202401,
        202402,
        202403,
    }
    hash_join_rows = draft.read("rows").collect()
    monkeypatch.setattr(buckets, "MAX_HASHED_KEYS", 0)
    assert "SortMergeJoin" in above_history(draft.read("rows"))
    draft.compact("rows")
    assert draft.tables["rows"]["layout"]["count"] == 4
    assert_same_rows(draft.read("rows"), hash_join_rows)


def test_close_scans_only_december_and_close_month_partitions(
    large_spark, snapshots, tmp_path, target, monkeypatch
):
    tables = build_worked_example()
    close_month = day("2023-10-01")
    tables["raw_reserve_snapshot"] += [
        ("CL1", month, 5.0, 1.0) for month in list_months(2022, 2023)
    ]
    book_dir = write_book(
        tmp_path,
        tables
        | {"reserve_feed": [(1, close_month, "CL1", day("2022-12-01"), 7.0, 0.0)]},
    )
    captured_dfs = []
    materialized = restating.materialized
    monkeypatch.setattr(
        restating,
        "materialized",
        lambda df: captured_dfs.append(df) or materialized(df),
    )
    assert_matches_definition(
        closing.month_end_close(large_spark, book_dir, target),
        "month_end_close",
        book_dir,
    )
    (reserves_df,) = [
        df for df in captured_dfs if "/reserves/" in get_executed_plan(df)
    ]
    assert get_scanned_months(reserves_df) == {202112, 202212, 202310, 202312}
