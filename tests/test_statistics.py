"""Tests that catalog row counts determine the join strategy unless the statistics are stale."""

import pytest

from claimladder.jobs.analyzing import analyze_sources, register_sources
from claimladder.plans import views
from claimladder.sources.names import NameConflictError
from claimladder.sources.statistics import get_catalog_row_count
from claimladder.sources.warehouse import Warehouse
from tests.books import build_worked_example, write_table
from tests.comparing import get_executed_plan


def test_broadcast_decision_uses_row_counts_over_file_sizes(spark, tmp_path, target):
    # Both tables compress to a few kB, but 40,000 claims take more than a megabyte in memory.
    session = spark.newSession()
    tables = build_worked_example() | {"raw_transactions": []}
    for name, rows in (
        tables | {"raw_claims": tables["raw_claims"][:1] * 40_000}
    ).items():
        write_table(tmp_path / name / "first.parquet", name, rows)

    def is_broadcast(query, threshold: str) -> bool:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        return "_salt" not in get_executed_plan(query(session, "catalog:measured"))

    register_sources(Warehouse(session, target), str(tmp_path), "measured")
    assert is_broadcast(views.enrich_reserves, "100k") and not is_broadcast(
        views.claim_base, "400"
    )
    analyze_sources(session, "catalog:measured")
    assert not is_broadcast(views.enrich_reserves, "100k") and is_broadcast(
        views.claim_base, "400"
    )
    assert [
        get_catalog_row_count(session, f"measured.{name}")
        for name in ("raw_claims", "raw_policy")
    ] == [40_000, 4]

    write_table(
        tmp_path / "raw_policy" / "second.parquet", "raw_policy", tables["raw_policy"]
    )
    assert not is_broadcast(views.claim_base, "400")
    assert (
        "rowCount"
        not in session.sql("EXPLAIN COST TABLE measured.raw_policy").first().plan
    )
    assert (
        "rowCount=4.00E+4"
        in session.sql("EXPLAIN COST TABLE measured.raw_claims").first().plan
    )


def test_analyze_sources_rejects_conflicting_table_name(spark, worked):
    spark.sql("CREATE DATABASE taken")
    spark.range(1).write.saveAsTable("taken.raw_claims")
    with pytest.raises(NameConflictError, match="taken.raw_claims"):
        analyze_sources(spark, worked, namespace="taken")
    assert not spark.catalog.tableExists("taken.raw_policy")
