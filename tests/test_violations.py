"""Tests for incremental data quality checks and fuzzy matching of orphan keys. All IDs are synthetic."""

import random

import pytest

from claimladder.jobs import feeds, violations
from claimladder.jobs.key_index import KeyIndex
from claimladder.operators import checks, joins, similarity
from claimladder.plans import stewardship
from claimladder.sources import warehouse as storage
from claimladder.sources.warehouse import Draft, Version, Warehouse
from tests.books import day, list_months, build_worked_example, write_book
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("replaced_by", [None, "slot"])
def test_key_index_matches_full_uniqueness_check_after_each_batch(
    large_spark, target, monkeypatch, replaced_by
):
    monkeypatch.setattr(storage, "MAX_PENDING_BATCHES", 1)
    rng = random.Random(1)
    dates = [None, *list_months(2024, 2024)[:3]]

    def generate_rows(n_rows: int) -> list[tuple]:
        return [
            tuple(map(rng.choice, ([None, *"abcdef"], dates, [None, 1, 2])))
            for _ in range(n_rows)
        ]

    def to_df(rows: list[tuple]):
        return large_spark.createDataFrame(
            rows, "id string, day date, slot int"
        ).coalesce(1)

    index = KeyIndex("index", ("id", "day"), "day", replaced_by)
    draft = Draft(Warehouse(large_spark, target).version())
    index.build(draft, to_df(table_rows := generate_rows(30)))
    for batch in (generate_rows(12), generate_rows(12)):
        table_rows = [
            row for row in table_rows if not (replaced_by and row in batch)
        ] + batch
        affected_keys = index.add_batch(draft, to_df(batch)).collect()
        assert {row[:2] for row in affected_keys} == {row[:2] for row in batch}
        assert_same_rows(
            index.repeated(draft),
            checks.check_unique_combination(to_df(table_rows), ["id", "day"]),
        )


def test_monthly_check_limits_key_broadcast_size_and_restores_threshold(
    spark, tmp_path, monkeypatch
):
    june = day("2024-06-01")
    one_mb_df = spark.range(1 << 17)
    broadcast_decisions = []
    original_read = Version.read

    def spy_read(self, name: str, **kwargs):
        if "keys" in kwargs:
            broadcast_decisions.append(joins.fits_broadcast(one_mb_df))
        return original_read(self, name, **kwargs)

    monkeypatch.setattr(Version, "read", spy_read)
    book_dir = write_book(
        tmp_path, {"payment_feed": [(1, june, "Z1", "CL9", june, 1.0)]}
    )
    assert_same_rows(
        violations.violation_history(spark, book_dir),
        [("orphan_payment", "CL9", None, june, None, 1)],
    )
    assert broadcast_decisions and not any(broadcast_decisions)
    assert joins.fits_broadcast(one_mb_df)


def test_violations_open_resolve_and_reopen_without_reading_history(
    spark, tmp_path, target, monkeypatch, stop_at_commit
):
    tables, (june, july, august) = build_worked_example(), list_months(2024, 2024)[5:8]
    tables["raw_payments"] += [
        tables["raw_payments"][0],
        ("Z1", "CL9", june, 1.0),
        ("Z2", "CL9", june, 1.0),
    ]
    tables["raw_reserve_snapshot"] += [("CL1", june, 1.0, 1.0)] * 2 + [
        (None, None, 1.0, 1.0)
    ] * 2
    tables["payment_feed"] = [
        (1, june, "Z1", "CL1", june, 1.0),
        (2, june, "Z2", "CL8", june, 1.0),
        (3, july, "Z2", "CL9", june, 1.0),
        (4, july, *tables["raw_payments"][0]),
    ]
    tables["reserve_feed"] = [
        (1, june, "CL1", june, 2.0, 0.0),
        (2, july, "CL1", day("2024-06-30"), 2.0, 0.0),
    ]
    tables["claim_feed"] = [(1, august, "CL9", "P9", june, june, "glass", 30)]
    book_dir = write_book(tmp_path / "book", tables)
    stop_at_commit(3)
    with pytest.raises(InterruptedError):
        violations.violation_history(spark, book_dir, target)
    tables_read, original_read = set(), Version.read
    monkeypatch.setattr(
        Version,
        "read",
        lambda self, name, **kwargs: tables_read.add(name)
        or original_read(self, name, **kwargs),
    )
    assert_same_rows(
        violations.violation_history(spark, book_dir, target),
        [
            ("payment", "Y1", None, None, july, 2),
            ("claim_date", "CL1", june, None, june, 2),
            ("claim_date", None, None, None, None, 2),
            ("claim_month", "CL1", june, None, june, 2),
            ("claim_month", "CL1", june, july, None, 2),
            ("claim_month", None, None, None, None, 2),
            ("orphan_payment", "CL9", None, None, june, 2),
            ("orphan_payment", "CL8", None, june, july, 1),
            ("orphan_payment", "CL9", None, july, august, 1),
            ("orphan_claim", "P9", None, august, None, 1),
        ],
    )
    assert tables_read and not tables_read & {
        feeds.PAYMENTS.table,
        feeds.RESERVES.table,
    }

    later_tables = {"reserve_feed": [(3, day("2024-09-01"), "CL7", june, 1.0, 1.0)]}
    feeds.merge_reserves(spark, write_book(tmp_path / "later", later_tables), target)
    with pytest.raises(ValueError, match="since they were last checked"):
        violations.violation_history(spark, book_dir, target)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_deletions", [2, similarity.MAX_DELETIONS])
def test_fuzzy_join_matches_brute_force_comparison(
    large_spark, monkeypatch, max_deletions
):
    monkeypatch.setattr(similarity, "MAX_DELETIONS", max_deletions)
    rng = random.Random(2)
    left, right = (
        [
            (rng.randrange(2), "".join(rng.choices("aé🚚", k=rng.randrange(7))))
            for _ in range(n_rows)
        ]
        for n_rows in (150, 600)
    )
    matches = similarity.join_within_one_edit(
        large_spark.createDataFrame([*left, (0, None)], "kind int, text string"),
        "text",
        large_spark.createDataFrame([*right, (0, None)], "kind int, other string"),
        "other",
        by=["kind"],
    )
    all_pairs = {
        (kind, a, b, edit_distance(a, b))
        for kind, a in left
        for right_kind, b in right
        if kind == right_kind
    }
    assert_same_rows(matches, [pair for pair in all_pairs if pair[3] <= 1])


def test_orphan_candidates_suggests_matches_for_mistyped_ids(spark, tmp_path):
    long_id = "X" * 3000 + "Y" * 3000
    claims = [
        (claim_id, None, None, None, None, None)
        for claim_id in ("CL12", "CL13", "CL123", "É", long_id)
    ]
    orphan_ids = [" cl12 ", " cl12 ", "CL1", "LC12", "", "é", long_id[1:], None]
    payments = [
        (f"P{i}", claim_id, None, None) for i, claim_id in enumerate(orphan_ids)
    ]
    candidates = stewardship.orphan_candidates(
        spark, write_book(tmp_path, {"raw_claims": claims, "raw_payments": payments})
    )
    assert_same_rows(
        candidates.drop("source_name"),
        [
            *[
                (" cl12 ", 2, "CL12", 0, True),
                (" cl12 ", 2, "CL13", 1, False),
                (" cl12 ", 2, "CL123", 1, False),
            ],
            *[
                ("CL1", 1, "CL12", 1, False),
                ("CL1", 1, "CL13", 1, False),
                ("LC12", 1, None, None, False),
            ],
            *[
                ("", 1, "É", 1, True),
                ("é", 1, "É", 1, True),
                (long_id[1:], 1, long_id, 1, True),
            ],
        ],
    )
