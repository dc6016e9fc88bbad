"""Test batch jobs for failure recovery, idempotency and incremental processing."""

import pytest

from claimladder.book import Book
from claimladder.jobs import (
    closing,
    feeds,
    history,
    marts,
    payments,
    publishing,
    quality,
    refresh,
)
from claimladder.operators.calendar import UnsoundCalendar
from claimladder.sources.schemas import BOOK_TABLES, RAW_SCHEMAS
from claimladder.sources.warehouse import ConcurrentCommit, Warehouse
from tests.books import (
    build_edge_case_book,
    day,
    list_months,
    build_worked_example,
    write_book,
)
from tests.comparing import assert_matches_definition, assert_same_rows, connect_duckdb
from tests.definitions import definition


@pytest.mark.parametrize(
    ("job", "nth_commit", "after"),
    [
        (feeds.merge_claims, 2, True),
        (feeds.merge_reserves, 3, False),
        (payments.incremental_payments, 2, False),
        (payments.incremental_payments_lookback, 2, True),
        (closing.month_end_close, 3, False),
        (history.record_history, 3, False),
    ],
)
def test_merge_resumes_after_interruption_and_is_idempotent(
    spark, awkward, target, stop_at_commit, job, nth_commit, after
):
    stop_at_commit(nth_commit, after)
    with pytest.raises(InterruptedError):
        job(spark, awkward, target)
    job(spark, awkward, target)
    final_version = Warehouse(spark, target).version().number
    assert_matches_definition(job(spark, awkward, target), job.__name__, awkward)
    assert Warehouse(spark, target).version().number == final_version


def test_incremental_paid_triangle_matches_full_recompute_after_each_batch(
    spark, tmp_path, target
):
    tables = build_edge_case_book(seed=2)
    for month in sorted({row[1] for row in tables["payment_feed"]}):
        feeds_to_date = {
            name: [row for row in tables[name] if row[1] <= month]
            for name in ("claim_feed", "payment_feed")
        }
        book_dir = write_book(tmp_path / str(month), tables | feeds_to_date)
        triangle_df = closing.incremental_paid_triangle(spark, book_dir, target)
        assert_matches_definition(triangle_df, "incremental_paid_triangle", book_dir)
    null_key_rows = [row for row in tables["claim_feed"] if row[2] is None]
    assert null_key_rows
    assert_same_rows(
        Warehouse(spark, target).read("claim_feed_quarantine"), null_key_rows
    )


def test_incremental_paid_triangle_reflects_extended_and_revised_calendar(
    spark, worked, tmp_path, target
):
    closing.incremental_paid_triangle(spark, worked, target)
    inflation_index = {2021: 1.02, 2022: 1.5, 2023: 1.08, 2024: 1.1}
    revised_calendar = [
        (month, 0, 0, 0, inflation_index[month.year], 0)
        for month in list_months(2021, 2024)[6:]
    ]
    book_dir = write_book(
        tmp_path, build_worked_example() | {"raw_calendar": revised_calendar}
    )
    triangle_df = closing.incremental_paid_triangle(spark, book_dir, target)
    assert_matches_definition(
        triangle_df.drop("paid_before"), "paid_triangle", book_dir
    )


def test_already_merged_batch_raises_concurrent_commit_error(spark, awkward, target):
    book = Book.at(spark, awkward)
    warehouse = Warehouse(spark, target)
    month = day("2026-01-01")
    with warehouse.draft() as draft:
        feeds.merge_month(book, draft, [feeds.CLAIMS], month)
    with pytest.raises(ConcurrentCommit), warehouse.draft() as draft:
        feeds.merge_month(book, draft, [feeds.CLAIMS], month)


def test_claim_correction_reassigns_history_without_restating_earlier_closes(
    spark, tmp_path, target
):
    tables = build_worked_example() | {
        "payment_feed": [(1, day("2023-11-01"), "Y9", "CL5", day("2023-11-01"), 100.0)],
        "claim_feed": [
            (
                1,
                day("2023-12-01"),
                "CL3",
                "P3",
                day("2021-06-05"),
                day("2022-06-05"),
                "theft",
                52,
            ),
            (
                2,
                day("2023-12-01"),
                "CL5",
                "P4",
                day("2023-10-01"),
                day("2023-12-01"),
                "glass",
                30,
            ),
        ],
    }
    book_dir = write_book(tmp_path, tables)
    november_rows = closing.month_end_close(
        spark, book_dir, target, max_months=1
    ).collect()
    assert sorted(row[1:4] for row in november_rows) == [
        (2021, 732, 0),
        (2022, 750, 0),
        (2023, 0, 0),
    ]
    all_rows = closing.month_end_close(spark, book_dir, target, max_months=1).collect()
    assert sorted(row[1:4] for row in all_rows if row not in november_rows) == [
        (2021, 1590, 710),
        (2023, 108, 300),
    ]
    assert len(all_rows) == 5


def test_late_delivery_for_closed_month_is_rejected_until_redated(
    spark, tmp_path, target
):
    november = day("2023-11-01")
    payment = ("Y9", "CL4", day("2023-11-20"), 100.0)
    tables = build_worked_example() | {
        "claim_feed": [(1, november, *build_worked_example()["raw_claims"][0])]
    }
    closing.month_end_close(spark, write_book(tmp_path / "claims", tables), target)
    late_dir = write_book(
        tmp_path / "late", tables | {"payment_feed": [(1, november, *payment)]}
    )
    with pytest.raises(
        feeds.LateDeliveries,
        match="2023-11 was merged with 0 deliveries of payment_feed",
    ):
        closing.month_end_close(spark, late_dir, target)
    redated_dir = write_book(
        tmp_path / "redated",
        build_worked_example() | {"payment_feed": [(1, day("2023-12-01"), *payment)]},
    )
    closes_df = closing.month_end_close(spark, redated_dir, target).filter(
        "accident_year = 2023"
    )
    assert sorted(row.paid_to_date for row in closes_df.collect()) == [0, 108]


def test_month_end_close_resumes_from_stored_ledger_after_calendar_change(
    spark, tmp_path, target, monkeypatch
):
    tables = build_edge_case_book(seed=4)
    first_month = day("2025-12-01")
    earlier_calendar = [
        (*row[:4], 1.25, row[5]) for row in tables["raw_calendar"][:30]
    ] + tables["raw_calendar"][50:]
    earlier_dir = write_book(
        tmp_path / "earlier", tables | {"raw_calendar": earlier_calendar}
    )
    closing.month_end_close(spark, earlier_dir, target, max_months=1)
    original_fn = closing.ledger_by_batch
    monkeypatch.setattr(
        closing,
        "ledger_by_batch",
        lambda book, batches, valued: original_fn(book, batches, valued),
    )
    later_dir = write_book(tmp_path / "later", tables)
    actual = [
        row
        for row in closing.month_end_close(spark, later_dir, target).collect()
        if row.batch_month > first_month
    ]
    with connect_duckdb(later_dir) as connection:
        expected = connection.sql(definition("month_end_close")).fetchall()
    assert_same_rows(actual, [row for row in expected if row[0] > first_month])


def test_history_supports_point_in_time_reads_and_skips_unchanged_records(
    spark, tmp_path, target
):
    tables, (june, july, august) = build_worked_example(), list_months(2024, 2024)[5:8]
    first, second, *others = tables["raw_payments"]
    corrected = (*first[:3], None)
    feed = [(1, june, *second), (2, june, *corrected), (3, july, *corrected)]
    feed += [(5, august, *first), (4, august, *corrected)]
    null_key_rows = [(1, july, "CL1", None, 1.0, 1.0)]
    book_dir = write_book(
        tmp_path, tables | {"payment_feed": feed, "reserve_feed": null_key_rows}
    )
    history_df = history.record_history(spark, book_dir, target).filter(
        "payment_id <= 'Y2'"
    )
    assert_same_rows(
        history_df.select("payment_id", "valid_from", "valid_to", "payment_amount"),
        [
            ("Y1", None, june, 100.0),
            ("Y1", june, august, None),
            ("Y1", august, None, 100.0),
            ("Y2", None, None, 200.0),
        ],
    )
    snapshot = Warehouse(spark, target).version()
    for close_month, payment in [
        (day("2024-05-01"), first),
        (june, corrected),
        (august, first),
    ]:
        assert_same_rows(
            history.read_tables_as_of(snapshot, close_month)["raw_payments"],
            [payment, second, *others],
        )
    assert_same_rows(snapshot.read("reserve_feed_quarantine"), null_key_rows)


def test_duplicate_calendar_month_is_reported_as_error(spark, tmp_path, target):
    tables = build_worked_example()
    tables["raw_calendar"] += tables["raw_calendar"][:1]
    book_dir = write_book(tmp_path, tables)
    warehouse = Warehouse(spark, target)
    errors_df = (
        quality.quality_report(spark, book_dir, target)
        .filter("status = 'error'")
        .select("relation", "check_name")
    )
    assert_same_rows(
        errors_df, [("raw_calendar", "unique"), ("stage_calendar", "unique")]
    )
    assert not warehouse.read("quality_verdict").first().passed
    assert tuple(
        publishing.publish_if_valid(Book.at(spark, book_dir), warehouse).first()
    ) == (1, 2, 0, False, None, None)

    lines = [
        ",".join(map(str, row))
        for row in (RAW_SCHEMAS["raw_calendar"].names, *tables["raw_calendar"])
    ]
    (tmp_path / "raw_calendar.csv").write_text("\n".join(lines))
    (tmp_path / "raw_claims.csv").write_text(",".join(RAW_SCHEMAS["raw_claims"].names))
    with pytest.raises(UnsoundCalendar):
        refresh.full_refresh(spark, book_dir, f"{target}/refresh", extracts=book_dir)
    snapshot = Warehouse(spark, f"{target}/refresh").version()
    assert snapshot.read("quality_verdict").first().n_errors == 2
    assert refresh.get_pending_stages(snapshot) == refresh.STAGES


def test_high_water_mark_decreases_when_latest_payment_is_backdated(spark, tmp_path):
    june, july = day("2024-06-01"), day("2024-07-01")
    tables = {
        "raw_payments": [
            ("old", "c", day("2024-06-10"), 1.0),
            ("post-dated", "c", day("2024-07-31"), 1.0),
        ],
        "payment_feed": [
            (1, june, "post-dated", "c", day("2024-06-01"), 1.0),
            (2, july, "on the threshold", "c", day("2024-03-12"), 1.0),
            (3, july, "just inside", "c", day("2024-03-13"), 1.0),
        ],
    }
    outcomes_df = payments.incremental_payments_lookback(
        spark, write_book(tmp_path, tables)
    )
    assert_same_rows(
        outcomes_df.select("threshold_date", "outcome"),
        [
            (day("2024-05-02"), "updated"),
            (day("2024-03-12"), "too_late"),
            (day("2024-03-12"), "inserted"),
        ],
    )


def test_initial_load_into_empty_table_inserts_entire_batch(spark, tmp_path):
    june, july = day("2024-06-01"), day("2024-07-01")
    feed = [
        (1, june, "undated", "c", None, 1.0),
        (2, june, "a", "c", june, 1.0),
        (3, july, "b", "c", june, 1.0),
    ]
    payments_df = payments.incremental_payments(
        spark, write_book(tmp_path, {"payment_feed": feed})
    )
    assert {row.payment_id for row in payments_df.collect()} == {"undated", "a"}


def test_full_refresh_resumes_from_first_pending_stage(
    spark, awkward, target, stop_at_commit
):
    warehouse = Warehouse(spark, target)
    assert refresh.full_refresh(spark, awkward, target, stage="load") is None
    loaded_payments = warehouse.version().tables["raw_payments"]
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        refresh.full_refresh(spark, awkward, target)
    assert not set(marts.MARTS) & set(warehouse.version().tables)

    assert_matches_definition(
        refresh.full_refresh(spark, awkward, target), "full_refresh", awkward
    )
    snapshot = warehouse.version()
    verdict = snapshot.read("quality_verdict").first()
    assert snapshot.tables["raw_payments"] == loaded_payments
    assert (verdict.n_checks, verdict.passed) == (146, False)
    assert "repeated_id" in {
        row.reason for row in snapshot.read("raw_claims_set_aside").collect()
    }
    assert refresh.get_pending_stages(snapshot) == refresh.STAGES


def test_full_refresh_supports_csv_only_sources(spark, worked, tmp_path, target):
    for name, rows in build_worked_example().items():
        lines = [",".join(map(str, row)) for row in (RAW_SCHEMAS[name].names, *rows)]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    for stage in ("load", "build"):
        loss_ratios_df = refresh.full_refresh(
            spark, str(tmp_path), target, stage=stage, extracts=str(tmp_path)
        )
    assert_matches_definition(loss_ratios_df, "loss_ratio_by_year", worked)


def test_quarantine_reconciles_row_counts_and_is_idempotent(spark, awkward, target):
    warehouse = Warehouse(spark, target)
    tables = build_edge_case_book(seed=1)
    valid_book = publishing.quarantine_invalid_rows(Book.at(spark, awkward), warehouse)
    for name in BOOK_TABLES:
        n_rejected = sum(
            row.n_rows for row in warehouse.read(f"{name}_rejected").collect()
        )
        assert 0 < n_rejected == len(tables[name]) - valid_book.source(name).count()
    publishing.quarantine_invalid_rows(valid_book, warehouse)
    assert all(warehouse.read(f"{name}_rejected").isEmpty() for name in BOOK_TABLES)


def test_marts_are_published_on_warnings_and_unchanged_on_errors(
    spark, worked, tmp_path, target
):
    warehouse = Warehouse(spark, target)
    tables = build_worked_example()
    published = publishing.publish_if_valid(Book.at(spark, worked), warehouse).first()
    assert tuple(published) == (1, 0, 2, True, 5150, 5150)
    live_marts = [warehouse.version().tables[name] for name in marts.MARTS]

    duplicates_dir = write_book(
        tmp_path, tables | {"raw_payments": tables["raw_payments"] * 2}
    )
    blocked = publishing.publish_if_valid(
        Book.at(spark, duplicates_dir), warehouse
    ).first()
    assert (
        blocked.attempt,
        blocked.n_errors,
        blocked.published,
        blocked.live_ultimate,
    ) == (2, 3, False, 5150)
    assert blocked.candidate_ultimate > 5150
    assert [warehouse.version().tables[name] for name in marts.MARTS] == live_marts
    assert warehouse.read("publish_reports").count() == 2 * 146
