"""Tests that warehouse commits are atomic and preserve existing data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimladder.sources import warehouse as storage
from claimladder.sources.scratch import materialized, get_checkpoint_dir
from claimladder.sources.warehouse import ConcurrentCommit, Draft, Warehouse
from tests.comparing import assert_same_rows


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)


def test_previous_version_is_readable_after_overwrite(spark, warehouse):
    v1_df = warehouse.write_table("numbers", spark.range(2))
    warehouse.write_table("numbers", spark.range(5))
    assert (
        v1_df.count(),
        warehouse.version(1).read("numbers").count(),
        warehouse.read("numbers").count(),
    ) == (2, 2, 5)


def test_failed_draft_is_not_visible_to_readers(spark, warehouse):
    warehouse.write_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="half way"), warehouse.draft() as draft:
        draft.marks["progress"] = "done"
        assert draft.replace("numbers", spark.range(5)).count() == 5
        assert warehouse.read("numbers").count() == 2
        draft.replace(
            "other",
            spark.range(9).selectExpr("IF(id < 5, id, raise_error('half way')) AS id"),
        )
    version = warehouse.version()
    assert (list(version.tables), version.marks, version.read("numbers").count()) == (
        ["numbers"],
        {},
        2,
    )


def test_concurrent_commit_is_rejected(warehouse):
    first = Draft(warehouse.version())
    second = Draft(warehouse.version())
    first.marks["writer"] = "first"
    first.commit()
    with pytest.raises(ConcurrentCommit):
        second.commit()
    assert warehouse.version().marks == {"writer": "first"}


def test_unrelated_files_in_target_are_preserved(spark, tmp_path):
    note_path = tmp_path / "odd [name] {x}" / "numbers" / "note.txt"
    note_path.parent.mkdir(parents=True)
    note_path.write_text("keep")
    warehouse = Warehouse(spark, note_path.parents[1])
    for n_rows in (1, 2):
        warehouse.write_table("numbers", spark.range(n_rows))
    assert (note_path.read_text(), warehouse.read("numbers").count()) == ("keep", 2)


def test_upserts_write_only_their_batch_until_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PENDING_BATCHES", 2)
    expected = [(None, 0), (0, 0), (0, 0), (1, 0), (1, 0)]
    warehouse.write_table(
        "rows",
        spark.sql(
            "FROM VALUES (NULL, 0), (0, 0), (0, 0), (1, 0), (1, 0) AS t (key, batch)"
        ),
    )
    layouts = []
    for batch in range(1, 5):
        with warehouse.draft() as draft:
            draft.upsert(
                "rows",
                spark.sql(
                    f"FROM VALUES (1, {batch}), (1 + {batch}, {batch}) t (key, batch)"
                ),
                ["key"],
            )
        expected = [row for row in expected if row[0] != 1] + [
            (1, batch),
            (1 + batch, batch),
        ]
        assert_same_rows(warehouse.read("rows"), expected)
        layouts.append(draft.folders("rows"))
    assert layouts[0][0] == layouts[1][0] != layouts[2][0] == layouts[3][0]
    assert [len(data_dirs) for data_dirs in layouts] == [2, 3, 2, 3]


def test_small_batches_are_compacted_without_rewriting_large_base_table(
    large_spark, target, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_BATCHES", 2)
    with Warehouse(large_spark, target).draft() as draft:
        draft.replace(
            "rows", large_spark.range(20_000).selectExpr("id", "0 AS batch"), ["id"]
        )
        base_dir = draft.folders("rows")[0]
        for batch in range(1, 5):
            draft.upsert(
                "rows",
                large_spark.range(batch, batch + 2).selectExpr(
                    "id", f"{batch} AS batch"
                ),
                ["id"],
            )
    assert (draft.folders("rows")[0], len(draft.folders("rows"))) == (base_dir, 3)
    for df in (draft.read("rows"), large_spark.sql(draft.sql("rows"))):
        assert df.count() == 20_000
        assert_same_rows(
            df.filter("batch > 0"), [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
        )


def test_directory_count_stays_bounded_across_appends(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 4)
    warehouse.write_table("log", spark.range(100, 20_000))
    for i in range(12):
        with warehouse.draft() as draft:
            draft.append("log", spark.range(i, i + 1, numPartitions=1))
        assert len(draft.folders("log")) <= 4
    latest_version = Warehouse(spark, warehouse.root).version()
    assert (latest_version.number, latest_version.folders("log")[0]) == (
        13,
        warehouse.version(1).folders("log")[0],
    )
    assert_same_rows(latest_version.read("log").filter("id < 100"), spark.range(12))


def test_routing_writes_every_table_even_when_empty(spark, warehouse):
    df = spark.range(5).selectExpr("id", "'why' AS reason")
    columns_by_table = {"low": ["id"], "high": ["id", "reason"], "none": ["id"]}
    for append in (False, False, True):
        with warehouse.draft() as draft:
            draft.route(
                df, F.expr("IF(id < 2, 'low', 'high')"), columns_by_table, append
            )
    assert [warehouse.read(name).count() for name in columns_by_table] == [4, 6, 0]
    assert {
        name: warehouse.read(name).columns for name in columns_by_table
    } == columns_by_table


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in path
        for path in materialized(spark.range(3)).inputFiles()
    )
    assert str(checkpoint_dir) in Warehouse.open(spark, None, "job").root


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
