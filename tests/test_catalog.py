"""Tests for persistent catalog entries, as read from another session after each kind of job."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs import (
    catalog,
    catalog_cycle,
    closing,
    dictionary,
    feeds,
    marts,
    publishing,
    refresh,
)
from claimladder.plans.view_sql import INTERMEDIATE_SQL, STAGING_SQL
from claimladder.session import run_concurrently
from claimladder.sources import names
from claimladder.sources.schemas import MARTS, RAW_SCHEMAS
from claimladder.sources.warehouse import Warehouse
from tests.books import day, build_worked_example, write_book
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    get_spark_types,
)
from tests.definitions import definition


def assert_all_published(spark, namespace: str, book_dir: str) -> None:
    reader = spark.newSession()

    def compare(name: str) -> None:
        assert_matches_definition(reader.table(f"{namespace}.{name}"), name, book_dir)

    run_concurrently(
        reader,
        [partial(compare, name) for name in (*STAGING_SQL, *INTERMEDIATE_SQL, *MARTS)],
    )


def test_published_relations_match_definitions_and_reflect_single_mart_refresh(
    spark, awkward, worked, tmp_path
):
    target = str(tmp_path / "it's [odd]")
    reader = spark.newSession()
    marts.build_marts(spark, awkward, target, namespace="built")
    assert_all_published(spark, "built", awkward)
    assert_matches_definition(
        reader.table("built.incurred_triangle"), "incurred_triangle", awkward
    )
    marts.incurred_triangle(spark, worked, target)
    assert_matches_definition(
        reader.table("built.incurred_triangle"), "incurred_triangle", worked
    )
    assert_matches_definition(
        reader.table("built.ultimate_loss"), "ultimate_loss", awkward
    )
    assert (
        names.own_properties(reader, "built.incurred_triangle")[names.ROW_COUNT] == "6"
    )
    assert all(
        column.description
        for column in reader.catalog.listColumns("built.incurred_triangle")
    )


def test_refresh_resumed_at_last_stage_publishes_all_relations(
    spark, worked, tmp_path, target
):
    for name, rows in build_worked_example().items():
        lines = [",".join(map(str, row)) for row in (RAW_SCHEMAS[name].names, *rows)]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    for stage in ("load", "build"):
        refresh.full_refresh(
            spark, str(tmp_path), target, stage=stage, extracts=str(tmp_path)
        )
    resumed_session = spark.newSession()
    refresh.full_refresh(resumed_session, str(tmp_path), target, namespace="refreshed")
    assert resumed_session.table("development_axes").count() == 81
    assert_all_published(spark, "refreshed", worked)


def test_blocked_publish_keeps_accepted_rows_in_views_and_marts(
    spark, worked, tmp_path, target
):
    tables = build_worked_example()
    duplicates_dir = write_book(
        tmp_path, tables | {"raw_payments": tables["raw_payments"] * 2}
    )
    attempts = publishing.gated_publish(
        spark, duplicates_dir, target, namespace="gated"
    ).collect()
    assert sorted((row.attempt, row.published) for row in attempts) == [
        (1, True),
        (2, False),
    ]
    publishing.quarantine_invalid_rows(
        Book.at(spark, write_book(tmp_path / "next", {})), Warehouse(spark, target)
    )
    assert_all_published(spark, "gated", worked)


def test_catalog_reflects_each_close_even_after_interruption(
    spark, tmp_path, target, stop_at_commit
):
    tables = build_worked_example()
    corrected = ("Y1", "CL1", day("2021-06-10"), 175.0)
    feed = [
        (1, day("2023-11-01"), *corrected[:3], 150.0),
        (2, day("2023-12-01"), *corrected),
    ]
    book_dir = write_book(tmp_path / "fed", tables | {"payment_feed": feed})
    closing.month_end_close(spark, book_dir, target, max_months=1, namespace="closed")
    stop_at_commit(1, after=True)
    with pytest.raises(InterruptedError):
        closing.month_end_close(spark, book_dir, target)
    assert (
        spark.newSession()
        .table("closed.stage_payments")
        .filter("payment_id = 'Y1'")
        .first()
        .payment_amount
        == 150
    )
    closing.month_end_close(spark, book_dir, target)
    merged = tables | {"raw_payments": [corrected, *tables["raw_payments"][1:]]}
    assert_all_published(spark, "closed", write_book(tmp_path / "merged", merged))

    snapshot = ("CL4", day("2024-01-02"), 1.0, 2.0)
    january_dir = write_book(
        tmp_path / "january", {"reserve_feed": [(1, day("2024-01-01"), *snapshot)]}
    )
    feeds.merge_reserves(spark, january_dir, target)
    assert_same_rows(
        spark.newSession().table("closed.stage_reserves"),
        [*tables["raw_reserve_snapshot"], snapshot],
    )


def test_rejects_invalid_namespace_identifier(spark, worked, target):
    with pytest.raises(ValueError, match="plain namespace"):
        catalog.publish(Warehouse(spark, target), "reports; SELECT 1", worked, {})


def publish_numbers(warehouse: Warehouse, namespace: str | None, n_rows: int) -> None:
    with warehouse.draft() as draft:
        draft.replace("numbers", warehouse.spark.range(n_rows))
        names.claim(
            draft,
            namespace,
            {
                "numbers": names.View(
                    "FROM numbers", "One number.", reads={"numbers": None}
                )
            },
        )


def test_name_conflict_raises_before_any_commit(spark, worked, target):
    spark.sql("CREATE DATABASE shared")
    spark.sql("CREATE VIEW shared.ultimate_loss AS SELECT 'theirs' AS owner")
    with pytest.raises(names.NameConflictError, match="shared.ultimate_loss"):
        marts.build_marts(spark, worked, target, namespace="shared")
    assert Warehouse(spark, target).version().number == 0
    assert_same_rows(
        spark.sql("SHOW TABLES IN shared").filter("NOT isTemporary"),
        [("shared", "ultimate_loss", False)],
    )
    assert spark.table("shared.ultimate_loss").first().owner == "theirs"


def test_catalog_syncs_on_every_commit_and_recovers_after_interruption(
    spark, target, stop_at_commit
):
    publish_numbers(Warehouse(spark, target), "counted", 1)
    Warehouse(spark, target).write_table("numbers", spark.range(2))
    stop_at_commit(1, after=True)
    with pytest.raises(InterruptedError):
        Warehouse(spark, target).write_table("numbers", spark.range(3))
    assert spark.table("counted.numbers").count() == 2
    Warehouse.open(spark, target, "any job")
    assert spark.table("counted.numbers").count() == 3


def test_last_warehouse_to_claim_namespace_owns_it_and_externally_replaced_view_is_preserved(
    spark, tmp_path
):
    first = Warehouse(spark, tmp_path / "first")
    second = Warehouse(spark, tmp_path / "second")
    row_counts = []
    for n_rows, (warehouse, namespace) in enumerate(
        [(first, "rival"), (second, "rival"), (first, None), (first, "rival")]
    ):
        publish_numbers(warehouse, namespace, n_rows)
        row_counts.append(spark.table("rival.numbers").count())
    assert row_counts == [0, 1, 1, 3]
    spark.sql("CREATE OR REPLACE VIEW rival.numbers AS SELECT 'theirs' AS owner")
    first.write_table("numbers", spark.range(9))
    assert spark.table("rival.numbers").first().owner == "theirs"


def test_view_reads_history_without_shuffle_and_stale_bucketed_tables_are_unregistered(
    large_spark, target
):
    warehouse = Warehouse(large_spark, target)
    reader = large_spark.newSession()
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    publish_numbers(warehouse, "bucketed", 0)
    for n_rows in (50, 90):
        with warehouse.draft() as draft:
            draft.replace(
                "numbers",
                large_spark.range(n_rows).selectExpr("id", "0 AS batch"),
                ["id"],
            )
            draft.upsert(
                "numbers",
                large_spark.range(40, 60).selectExpr("id", "1 AS batch"),
                ["id"],
            )
        plan_above_scan, bucketed, _ = get_executed_plan(
            reader.table("bucketed.numbers")
        ).partition("Bucketed: true")
        assert bucketed and not re.search(r"Exchange|Sort \[", plan_above_scan)
        assert tuple(
            reader.sql("SELECT count(*), sum(batch) FROM bucketed.numbers").first()
        ) == (max(n_rows, 60), 20)
    assert reader.sql("SHOW TABLES IN bucketed LIKE 'history*'").count() == 1
    assert warehouse.version(2).read("numbers").count() == 60


def test_published_views_salt_skewed_claim_in_any_session(large_spark, awkward, target):
    catalog_cycle.store_and_publish(Warehouse(large_spark, target), awkward, "salted")
    reader = large_spark.newSession()
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reader.conf.set("spark.sql.adaptive.enabled", "false")
    for name in ("claim_base", "enrich_payments", "enrich_reserves"):
        assert re.search(
            r"SortMergeJoin \[\w+#\d+, salt",
            get_executed_plan(reader.table(f"salted.{name}")),
        )
        assert_matches_definition(reader.table(f"salted.{name}"), name, awkward)
    rows = (
        reader.table("salted.enrich_reserves")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in rows if row.claim_id == "CL0"}) > 2


def test_publish_catalog_stages_match_hand_computed_values(spark, tmp_path):
    close_month = day("2023-12-01")
    book_dir = write_book(
        tmp_path,
        build_worked_example()
        | {"payment_feed": [(1, close_month, "Z1", "CL3", close_month, 100.0)]},
    )
    results = {
        (row.stage, row.relation): row
        for row in catalog_cycle.publish_catalog(spark, book_dir).collect()
    }

    def get_stage_values(relation: str, metric: str) -> list:
        return [results[stage, relation][metric] for stage in (1, 2, 3, 4)]

    # The payment is indexed to 108, which raises the first factor from 2.5 to 2.635.
    assert len(results) == 76
    assert (
        get_stage_values("stage_payments", "n_rows")
        == get_stage_values("enrich_payments", "n_rows")
        == [8, 9, 9, 9]
    )
    assert get_stage_values("incurred_triangle", "control_total") == [
        4500,
        4500,
        4608,
        4608,
    ]
    assert get_stage_values("ultimate_loss", "control_total") == pytest.approx(
        [5150, 5150, 5150, 1100 + 3791.24 + 790.5]
    )


def test_data_dictionary_profiles_post_merge_views_and_pre_merge_marts(spark, awkward):
    entries = dictionary.data_dictionary(spark, awkward)
    merge_jobs = {"raw_claims": "merge_claims", "raw_payments": "incremental_payments"}
    merge_ctes = ", ".join(
        f"{name} AS (SELECT {', '.join(RAW_SCHEMAS[name].names)} FROM ({definition(job)}))"
        for name, job in (
            merge_jobs | {"raw_reserve_snapshot": "merge_reserves"}
        ).items()
    )
    expected = []
    with connect_duckdb(awkward) as connection:
        for layer, name in [
            (layer, name)
            for layer, relations in catalog.LAYERS.items()
            for name in relations
        ]:
            rows = connection.sql(
                definition(name)
                if layer == "mart"
                else f"WITH {merge_ctes} FROM ({definition(name)})"
            )
            for column, data_type, values in zip(
                rows.columns, get_spark_types(rows), zip(*rows.fetchall())
            ):
                n_distinct = (
                    None if data_type == "double" else len(set(values) - {None})
                )
                expected.append(
                    (
                        name,
                        column,
                        layer,
                        data_type,
                        len(values),
                        values.count(None),
                        n_distinct,
                    )
                )
    assert_same_rows(entries.drop("relation_comment", "column_comment"), expected)
    rows = entries.collect()
    assert all(
        row.relation_comment.strip() and row.column_comment.strip() for row in rows
    )
    assert len({row.relation_comment for row in rows}) == 19
    assert len({(row.relation, row.column_comment) for row in rows}) == len(rows)


def test_data_dictionary_lists_all_columns_with_zero_counts_for_empty_book(
    spark, empty
):
    entries = dictionary.data_dictionary(spark, empty).collect()
    assert len(entries) == 125
    assert all(
        row[-3:] == (0, 0, None if row.data_type == "double" else 0) for row in entries
    )
