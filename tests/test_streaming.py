"""Streams give the batch result whatever the order of arrival, and wherever they are stopped."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from claimladder.sources.readers import SchemaMismatch, read_source
from claimladder.sources.warehouse import Warehouse
from claimladder.streaming import approvals, claims, payments, triangle
from tests.books import build_edge_case_book, write_book, write_table
from tests.comparing import assert_matches_definition

SECONDS_PER_YEAR = 365 * 24 * 3600

STREAMING_SOURCES = {
    payments.stream_enrich_payments: ["raw_payments"],
    payments.stream_payment_checks: ["payment_feed"],
    triangle.stream_incurred_triangle: ["raw_payments", "raw_reserve_snapshot"],
    claims.stream_latest_reserves: ["reserve_feed"],
    claims.stream_claim_status: ["raw_transactions"],
    claims.stream_handler_workload: ["raw_transactions"],
    approvals.stream_approval_payments: ["raw_transactions", "raw_payments"],
}


@pytest.mark.parametrize("job", STREAMING_SOURCES)
def test_late_files_and_stops_on_either_side_of_a_commit(
    spark, tmp_path, target, stop_at_commit, job
):
    tables = build_edge_case_book(seed=3)
    landing = tmp_path / "landing"
    for name in ("raw_claims", "raw_calendar"):
        write_table(landing / f"{name}.parquet", name, tables[name])

    def deliver(part: int) -> None:
        for name in STREAMING_SOURCES[job]:
            path = landing / f"{name}.parquet" / f"{part}.parquet"
            write_table(path, name, tables[name][part::2])
            written_at = path.stat().st_mtime - part * SECONDS_PER_YEAR
            os.utime(path, (written_at, written_at))

    deliver(0)
    assert_matches_definition(job(spark, str(landing), target), job.__name__, landing)
    deliver(1)
    for after in (False, True):
        stop_at_commit(1, after)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, str(landing), target)
    assert_matches_definition(job(spark, str(landing), target), job.__name__, landing)


def test_every_delivery_ends_in_exactly_one_output(spark, awkward, target):
    for _ in range(2):
        payments.stream_payment_checks(spark, awkward, target)
    stored = Warehouse(spark, target).version()
    accepted, quarantined = (
        stored.read(name).collect()
        for name in (payments.ACCEPTED, payments.QUARANTINED)
    )
    delivered = [row[0] for row in build_edge_case_book(seed=1)["payment_feed"]]
    assert sorted(row.delivery_id for row in accepted + quarantined) == sorted(
        delivered
    )
    assert {row.severity for row in accepted} == {"pass", "warn"}
    assert {row.verdict for row in quarantined} == {"null_value", "unknown_claim"}
    assert stored.marks[f"{payments.COUNTS}_last_batch"] >= 2


def test_a_folder_of_one_file_in_other_types_runs_in_batches_and_stays_open(
    spark, awkward, tmp_path, target
):
    types = {
        "delivery_id": "int",
        "valuation_date": "string",
        "case_reserve_amount": "decimal(18,2)",
    }
    rows = read_source(spark, awkward, "reserve_feed")
    rows, landing = (
        rows.withColumns({name: rows[name].cast(kind) for name, kind in types.items()}),
        tmp_path / "a b",
    )
    for half, last_batch in [(0, 2), (1, 3)]:
        rows.filter(f"delivery_id % 2 = {half}").coalesce(1).write.mode(
            "append"
        ).parquet(str(landing / "reserve_feed"))
        latest = claims.stream_latest_reserves(spark, str(landing), target)
        assert (
            Warehouse(spark, target).version().marks["latest_reserves_last_batch"]
            == last_batch
        )
    assert_matches_definition(latest, "stream_latest_reserves", awkward)


def test_a_stream_without_any_file_yet_is_empty(spark, tmp_path):
    (tmp_path / "raw_transactions").mkdir()
    settings = spark.conf.getAll
    assert claims.stream_claim_status(spark, str(tmp_path)).collect() == []
    assert spark.conf.getAll == settings


def test_files_that_lack_a_declared_column_are_refused(spark, tmp_path):
    write_table(tmp_path / "reserve_feed" / "0.parquet", "raw_reserve_snapshot", [])
    with pytest.raises(SchemaMismatch, match="delivery_id is missing"):
        claims.stream_latest_reserves(spark, str(tmp_path))


def test_a_catalog_table_can_be_streamed(spark, awkward):
    spark.sql("CREATE DATABASE deliveries")
    read_source(spark, awkward, "reserve_feed").write.saveAsTable(
        "deliveries.reserve_feed"
    )
    latest = claims.stream_latest_reserves(spark, "catalog:deliveries")
    assert_matches_definition(latest, "stream_latest_reserves", awkward)


@pytest.mark.parametrize(
    "job",
    [
        payments.stream_enrich_payments,
        payments.stream_payment_checks,
        triangle.stream_incurred_triangle,
    ],
)
def test_small_batches_against_claims_that_are_too_large_to_broadcast(
    spark, tmp_path, target, job
):
    tables = build_edge_case_book(seed=3)
    chance = random.Random(1)
    idle = [
        (chance.randbytes(200).hex(), *tables["raw_claims"][0][1:])
        for _ in range(2_000)
    ]
    book = write_book(
        tmp_path / "book", {**tables, "raw_claims": [*tables["raw_claims"], *idle]}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "60k")
    assert_matches_definition(job(session, book, target), job.__name__, book)
