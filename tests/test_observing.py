"""Test row-level quality checks whose failure counts are collected as observed metrics during writes."""

import re

from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs import quality, refresh
from claimladder.operators import grading
from claimladder.operators.rules import row_conditions
from claimladder.sources.schemas import MARTS
from claimladder.sources.warehouse import Draft, Warehouse
from tests.comparing import assert_same_rows, get_executed_plan


def test_failures_are_counted_once_accumulated_and_invalidated_by_unobserved_writes(
    spark, target
):
    draft = Draft(Warehouse(spark, target).version())
    all_conditions = ["id >= 3", "nullif(id, 0) > 1"]
    draft.replace(
        "sorted",
        spark.range(10).repartition(3).orderBy(F.desc("id")),
        watched=all_conditions,
    )
    assert draft.failures("sorted") == {"id >= 3": 3, "nullif(id, 0) > 1": 1}
    draft.replace("empty", spark.range(10).filter("false"), watched=all_conditions)
    assert draft.failures("empty") == dict.fromkeys(all_conditions, 0)
    for conditions in (all_conditions, all_conditions[:1]):
        parity = F.expr("IF(id % 2 = 0, 'even', 'odd')")
        draft.route(
            spark.range(10),
            parity,
            {"even": ["id"], "odd": ["id"]},
            append=True,
            watched=conditions,
        )
    assert (draft.failures("even"), draft.failures("odd")) == ({"id >= 3": 4}, {})
    draft.append("even", spark.range(1))
    draft.upsert("sorted", spark.range(1), ["id"])
    assert draft.failures("even") == draft.failures("sorted") == {}


def test_observed_check_does_not_scan_its_column(spark, worked):
    relations = {"rows": Book.at(spark, worked).payments}
    (check,) = grading.non_negative("payment_amount")
    report_df = grading.grade(
        {"rows": [check, grading.unique("claim_id")]}, relations, {check.condition: 7}
    )
    assert_same_rows(
        report_df.select("check_name", "n_failures"),
        [("non_negative", 7), ("unique", 3)],
    )
    assert re.findall("ReadSchema: (.*)", get_executed_plan(report_df)) == [
        "struct<claim_id:string>"
    ]


def test_refresh_report_from_observed_metrics_matches_full_scan(spark, awkward, target):
    refresh.full_refresh(spark, awkward, target)
    snapshot = Warehouse(spark, target).version()
    tables = refresh._get_loaded_tables(snapshot)
    get_metrics = quality.build_metrics_lookup(snapshot, tables)
    assert all(
        list(get_metrics(name)) == row_conditions(name) for name in (*tables, *MARTS)
    )
    assert sum(get_metrics("stage_reserves").values()) > 0
    book = refresh._read_loaded_book(Book.at(spark, awkward), snapshot)
    expected_df = quality.check_book(
        spark, book, lambda: {name: snapshot.read(name) for name in MARTS}
    )
    assert_same_rows(snapshot.read("quality_report"), expected_df)
