"""Tests for reading multiline CSV records across input splits. All records, including malformed ones, are synthetic."""

import csv
import random

import pytest

from claimladder.sources import csv_records
from claimladder.sources.csv_extracts import build_header, read_csv, read_lines
from claimladder.sources.schemas import RAW_SCHEMAS
from tests.comparing import assert_same_rows, get_executed_plan

HEADER = build_header(RAW_SCHEMAS["raw_payments"])


@pytest.fixture(scope="module")
def finely_split(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def read(spark, input_dir, **options):
    return read_csv(spark, str(input_dir), "raw_payments", **options)


def test_handles_split_boundaries_inside_quoted_fields(finely_split, tmp_path):
    rng, expected = random.Random(1), []
    fragments = [
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ",",
        "é🚚",
        "\np,c,2024-01-01,1\n",
        f"\n{HEADER}\n",
        "\n\n",
    ]
    (tmp_path / "raw_payments").mkdir()
    for name, line_ending, n_rows in [
        ("a", "\r\n", 400),
        ("b", "\n", 3),
        ("c", "\n", 4),
    ]:
        texts = [
            "x" + "".join(rng.choices(fragments, k=rng.choice([0, 1, 6])))
            for _ in range(n_rows)
        ]
        texts[2] = "a line without quotes\n" * n_rows
        rows = [
            (f"{name}\n{i}" if i % 9 == 0 else f"{name}{i}", text, None, 1.5)
            for i, text in enumerate(texts)
        ]
        with open(
            tmp_path / "raw_payments" / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(
                file, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
            ).writerows([HEADER.split(","), *rows])
        expected += [(*row, None, None, None) for row in rows]
    assert (
        read_lines(finely_split, str(tmp_path), "raw_payments")
        .select("split_start")
        .distinct()
        .count()
        > 8
    )
    assert_same_rows(read(finely_split, tmp_path, dialect="multiline"), expected)


def test_rejects_entire_malformed_record_and_reads_single_line_records_without_shuffle(
    finely_split, tmp_path
):
    (tmp_path / "raw_payments.csv").write_text(f'{HEADER}\np1,"a\nb",soon,1\np2,"",,2')
    rejected_row = (
        None,
        None,
        None,
        None,
        "raw_payments.csv",
        'p1,"a\nb",soon,1',
        "field of the wrong form",
    )
    valid_row = ("p2", None, None, 2.0, None, None, None)
    assert_same_rows(
        read(finely_split, tmp_path, dialect="multiline"), [rejected_row, valid_row]
    )
    (tmp_path / "raw_payments.csv").write_text(
        f'{HEADER}\np1,"",,1.0E-4\np2,,,2\n"p3",,,3'
    )
    export_df = read(finely_split, tmp_path, dialect="export")
    assert_same_rows(
        export_df.select("claim_id", "payment_amount"),
        [("", 1e-4), (None, 2.0), (None, 3.0)],
    )
    assert "Exchange" not in get_executed_plan(
        export_df
    ) and "Python" not in get_executed_plan(export_df)


@pytest.mark.parametrize("last_line", ["", 'p"3,c,,1'])
def test_unclosed_quote_raises_in_multiline_dialect(
    finely_split, tmp_path, monkeypatch, last_line
):
    monkeypatch.setattr(csv_records, "MAX_QUOTED_BYTES", 4000)
    (tmp_path / "raw_payments.csv").write_text(
        f'{HEADER}\np"1,c,,1\n' + "p2,c,,1\n" * 1200 + last_line
    )
    with pytest.raises(csv_records.UnclosedQuoteError, match="raw_payments.csv"):
        read(finely_split, tmp_path, dialect="multiline")
    assert read(finely_split, tmp_path).filter("reason IS NULL").count() == 1200
