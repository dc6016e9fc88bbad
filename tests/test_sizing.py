"""Tests that task count, not task size, grows with the input. Tasks are scaled down to kilobytes; IDs are synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from claimladder.jobs import catalog, catalog_cycle, export, publishing, quality
from claimladder.models import learning_curve
from claimladder.plans import handling, views
from claimladder.sources import sizing
from claimladder.sources.csv_extracts import build_header, read_csv
from claimladder.sources.readers import SchemaMismatch, read_source
from claimladder.sources.schemas import RAW_SCHEMAS
from claimladder.sources.warehouse import Warehouse
from tests.books import list_months, build_worked_example, write_book
from tests.comparing import assert_matches_definition, get_executed_plan

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def long_history(tmp_path_factory) -> str:
    months = list_months(2021, 2023)
    snapshots = [(f"CL{i // 36}", months[i % 36], i / 4, 1.0) for i in range(36_000)]
    book_dir = write_book(
        tmp_path_factory.mktemp("long"),
        build_worked_example() | {"raw_reserve_snapshot": snapshots},
    )
    path = f"{book_dir}/raw_reserve_snapshot.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    return book_dir


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that defaults to one scan task and two shuffle partitions for a small table."""
    monkeypatch.setattr(sizing, "SCAN_BYTES", 16 << 10)
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 16 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


@pytest.fixture
def tuned_session(session):
    """Return a session with large partition sizes, as if set by the user or by cluster defaults."""
    session.conf.set(SCAN_SIZE_CONF, "128m")
    session.conf.set(SHUFFLE_SIZE_CONF, "64m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def assert_parallelism_increases(query, session, book_dir: str) -> None:
    """Assert that at least two stages (a scan and its post-shuffle stage) exceed the session's default task count."""
    sc = session.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", query.__name__)
    try:
        query(session, book_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.__name__))
    )
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    assert sum(stage.numCompletedTasks >= 9 for stage in stages) >= 2


def assert_parallelism_increases_when_tuned(
    query, tuned_session, book_dir: str
) -> None:
    """Assert that parallelism increases and configs are restored. A separate job group excludes earlier runs."""
    renamed_query = partial(query)
    renamed_query.__name__ = f"tuned_{query.__name__}"
    assert_parallelism_increases(renamed_query, tuned_session, book_dir)
    assert [
        tuned_session.conf.get(key) for key in (SCAN_SIZE_CONF, SHUFFLE_SIZE_CONF)
    ] == ["128m", "64m"]


def test_partition_count_scales_with_largest_source(session):
    def tune_and_get_partitions(n_rows: int) -> str | None:
        sizing.tune_partitions_for_source(session.range(n_rows))
        return session.conf.get(INITIAL_PARTITIONS_CONF, None)

    assert [tune_and_get_partitions(n << 10) for n in (1, 50, 500, 50)] == [
        None,
        "50",
        "500",
        "500",
    ]


def test_user_partition_configs_are_preserved(session, long_history):
    session.conf.set(INITIAL_PARTITIONS_CONF, "3")
    session.conf.set(SCAN_SIZE_CONF, "1g")
    read_source(session, long_history, "raw_reserve_snapshot")
    assert (
        session.conf.get(INITIAL_PARTITIONS_CONF),
        session.conf.get(SCAN_SIZE_CONF),
    ) == ("3", "1g")


def test_non_broadcast_lookup_uses_shuffled_hash_join(session, long_history):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    enriched = views.enrich_reserves(session, long_history)
    assert len(enriched.collect()) == 36_000
    assert "ShuffledHashJoin" in get_executed_plan(enriched)


def test_published_totals_session_inherits_partition_configs(
    session, long_history, monkeypatch
):
    reader_sessions = []
    control_figures = catalog_cycle.control_figures
    monkeypatch.setattr(catalog, "LAYERS", {"staging": ("one_row",)})
    monkeypatch.setattr(
        catalog_cycle,
        "control_figures",
        lambda reader, *args: reader_sessions.append(reader)
        or control_figures(reader, *args),
    )
    session.sql("CREATE DATABASE sized")
    session.sql("CREATE VIEW sized.one_row AS SELECT 1 AS one")
    read_source(session, long_history, "raw_reserve_snapshot")
    assert catalog_cycle.read_published_totals(session, "sized").first().n_rows == 1
    assert [
        reader_sessions[0].conf.get(key)
        for key in (SCAN_SIZE_CONF, INITIAL_PARTITIONS_CONF)
    ] == ["16384", session.conf.get(INITIAL_PARTITIONS_CONF)]


def test_staging_checks_scale_out(session, long_history):
    assert_parallelism_increases(quality.staging_checks, session, long_history)


def test_row_validation_scales_out(session, long_history):
    assert_parallelism_increases(publishing.quarantine_bad_rows, session, long_history)


def test_payment_claim_status_scales_out(session, long_history):
    assert_parallelism_increases(handling.payment_claim_status, session, long_history)


def test_reserve_curve_fit_scales_out(session, long_history):
    assert_parallelism_increases(
        learning_curve.reserve_curve_fit, session, long_history
    )


def test_csv_reload_scales_out(session, long_history):
    assert_parallelism_increases(export.reload_exported_csv, session, long_history)


def test_csv_reload_scales_out_despite_large_partition_configs(
    tuned_session, long_history
):
    assert_parallelism_increases_when_tuned(
        export.reload_exported_csv, tuned_session, long_history
    )


def test_overlapping_size_limits_never_increase_configs_and_restore_on_last_exit(
    tuned_session,
):
    tuned_session.conf.set(SHUFFLE_SIZE_CONF, "1k")
    first = sizing.limit_partition_sizes(tuned_session)
    second = sizing.limit_partition_sizes(tuned_session)
    first.__enter__()
    with pytest.raises(InterruptedError), second:
        first.__exit__(None, None, None)
        assert [
            tuned_session.conf.get(key) for key in (SCAN_SIZE_CONF, SHUFFLE_SIZE_CONF)
        ] == ["16384", "1024"]
        raise InterruptedError
    assert [
        tuned_session.conf.get(key) for key in (SCAN_SIZE_CONF, SHUFFLE_SIZE_CONF)
    ] == ["128m", "1k"]


def test_misplaced_header_is_rejected_without_sorting_lines(
    session, tmp_path, monkeypatch
):
    df_class, plans = type(session.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or original_collect(df),
    )
    (tmp_path / "raw_payments").mkdir()
    (tmp_path / "raw_payments" / "50% late.csv").write_text(
        f"z,c,,1\n{build_header(RAW_SCHEMAS['raw_payments'])}\na,c,,2"
    )
    with pytest.raises(SchemaMismatch, match="late.csv is headed 'z,c,,1'"):
        read_csv(session, str(tmp_path), "raw_payments")
    scan_stage = plans[0].rpartition("Exchange")[2]
    assert "FileScan text" in scan_stage and "Sort" not in scan_stage


def test_rows_are_routed_without_sorting(session, target, monkeypatch):
    max_writers_conf = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    plans = []
    session.conf.unset(max_writers_conf)
    session.sql(
        "CREATE TABLE routed (id long, destination string) USING parquet PARTITIONED BY (destination)"
    )

    def explain_and_write(writer, path):
        plans.append(
            session.sql(
                "EXPLAIN INSERT INTO routed SELECT id, string(id % 3) FROM range(9)"
            )
            .first()
            .plan
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with Warehouse(session, target).draft() as draft:
        routed_dfs = draft.route(
            session.range(9), F.expr("chr(97 + id % 3)"), dict.fromkeys("abc", ["id"])
        )
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert sorted(row.id for row in routed_dfs["b"].collect()) == [1, 4, 7]
    assert session.conf.get(max_writers_conf, None) is None


def test_staging_checks_scale_out_despite_large_partition_configs(
    tuned_session, long_history
):
    assert_parallelism_increases_when_tuned(
        quality.staging_checks, tuned_session, long_history
    )


def test_row_validation_scales_out_despite_large_partition_configs(
    tuned_session, long_history
):
    assert_parallelism_increases_when_tuned(
        publishing.quarantine_bad_rows, tuned_session, long_history
    )


def test_payment_claim_status_scales_out_despite_large_partition_configs(
    tuned_session, long_history
):
    assert_parallelism_increases_when_tuned(
        handling.payment_claim_status, tuned_session, long_history
    )
    payments = handling.payment_claim_status(tuned_session, long_history)
    assert_matches_definition(payments, "payment_claim_status", long_history)


def test_reserve_curve_fit_scales_out_despite_large_partition_configs(
    tuned_session, long_history
):
    assert_parallelism_increases_when_tuned(
        learning_curve.reserve_curve_fit, tuned_session, long_history
    )
