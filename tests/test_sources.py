"""Tests for schema enforcement and CSV ingestion and export. All data, including malformed lines, is synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs import export, ingest
from claimladder.operators import staging
from claimladder.sources.csv_exchange import read_exported_csv
from claimladder.sources.csv_extracts import restore_csv_files, read_csv
from claimladder.sources.readers import SchemaMismatch, read_source
from claimladder.sources.schemas import BOOK_TABLES, RAW_SCHEMAS
from claimladder.sources.warehouse import Warehouse
from tests.books import build_edge_case_book, day, build_worked_example, write_book
from tests.comparing import assert_same_rows


def test_strings_are_cast_to_declared_types(spark):
    columns = "payment_amount, payment_date, claim_id, payment_id, undeclared"
    raw_df = spark.sql(
        f"FROM VALUES ('-1.5', '2024-02-29', 'c', 'p', 0) AS t ({columns})"
    )
    assert_same_rows(
        staging.stage_payments(raw_df), [("p", "c", day("2024-02-29"), -1.5)]
    )


def test_schema_error_reports_all_mismatches(spark):
    raw_df = spark.sql(
        "SELECT 'p' AS payment_id, 3 AS payment_date, 1.5 AS payment_amount"
    )
    with pytest.raises(
        SchemaMismatch, match="raw_payments: claim_id is missing.*payment_date is int"
    ):
        staging.stage_payments(raw_df)


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_claims"):
        read_source(spark, str(tmp_path), "raw_claims")


def test_reads_sources_from_catalog(spark, worked):
    spark.sql("CREATE DATABASE landing")
    read_source(spark, worked, "raw_payments").write.saveAsTable("landing.raw_payments")
    assert_same_rows(
        Book.at(spark, "catalog:landing").payments,
        build_worked_example()["raw_payments"],
    )


@pytest.mark.parametrize("extra", [day("2021-01-01"), day("2024-01-15"), None])
def test_calendar_requires_one_row_per_month(spark, tmp_path, extra):
    months = [*build_worked_example()["raw_calendar"], (extra, 0, 0, 0, 1.0, 0)]
    calendar = Book.at(spark, write_book(tmp_path, {"raw_calendar": months})).calendar
    with pytest.raises(ValueError, match="each month once"):
        calendar.lookup(month="date_month")


def test_strict_csv_parsing_rejects_only_malformed_lines(spark, tmp_path):
    valid_lines = {
        "p1,c,2024-02-29,-1.50": ("p1", "c", day("2024-02-29"), -1.5),
        '"p""2"," a,b ","2024-01-01","007"': ('p"2', " a,b ", day("2024-01-01"), 7.0),
        '#p3\\,"",,': ("#p3\\", None, None, None),
        ",,,": (None, None, None, None),
        f'p4,"{"é," * 50_000}",,0': ("p4", "é," * 50_000, None, 0.0),
    }
    invalid_numbers = ("NaN", "1e3", "+1", "1.", ".5", " 1", "٣")
    invalid_lines = {
        '"p,c,2024-01-01,1': "malformed quoting",
        'p"x,c,2024-01-01,1': "malformed quoting",
        '"p"x,c,2024-01-01,1': "malformed quoting",
        "p,c,2024-01-01": "wrong field count",
        "p,c,2024-01-01,1,5": "wrong field count",
        " ": "wrong field count",
        **{
            f"p,c,2024-01-01,{number}": "field of the wrong form"
            for number in invalid_numbers
        },
        "p,c,01/02/2024,1": "field of the wrong form",
        "p,c,2023-02-29,1": "no such value",
        "p,c,2024-01-01," + "9" * 400: "no such value",
    }
    header = ",".join(RAW_SCHEMAS["raw_payments"].names)
    text = (
        "\ufeff"
        + "\r\n".join([header, *invalid_lines, ""])
        + "\n"
        + "\n".join([header, *valid_lines])
    )
    (tmp_path / "raw_payments.csv").write_bytes(text.encode())
    rows = read_csv(spark, str(tmp_path), "raw_payments").collect()
    assert [row[:4] for row in rows if not row.reason] == list(valid_lines.values())
    assert [row[4:] for row in rows if row.reason] == [
        ("raw_payments.csv", *line) for line in invalid_lines.items()
    ]


def test_accepts_quoted_header(spark, tmp_path):
    (tmp_path / "raw_payments.csv").write_text(
        '"payment_id",claim_id,"payment_date","payment_amount"\r\np,c,,1\r\n'
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), "raw_payments"),
        [("p", "c", None, 1.0, None, None, None)],
    )


@pytest.mark.parametrize(
    "first_line",
    ["claim_id,payment_id,payment_date,payment_amount", "p0,c,2024-01-01,1", ""],
)
def test_invalid_header_fails_load_and_reports_file_name(
    spark, worked, tmp_path, target, first_line
):
    (tmp_path / "raw_payments").mkdir()
    for name, header in {
        "good": ",".join(RAW_SCHEMAS["raw_payments"].names),
        "other": first_line,
    }.items():
        (tmp_path / "raw_payments" / f"{name}.csv").write_text(
            f"{header}\nc,p,2024-01-01,1\n"
        )
    with pytest.raises(SchemaMismatch, match="other.csv is headed"):
        ingest.load_csv_sources(spark, worked, target, extracts=str(tmp_path))
    assert Warehouse(spark, target).version().number == 0


def test_restored_csv_files_have_declared_header_and_original_line_order(
    spark, tmp_path
):
    lines = (
        spark.range(1200)
        .orderBy(F.xxhash64("id"))
        .selectExpr(
            "'raw_payments' AS source_name",
            "string(id % 12) AS file_name",
            "int(id / 12) + 1 AS line_no",
        )
    )
    restore_csv_files(
        lines.selectExpr("*", "string(line_no) AS line_text"), str(tmp_path / "files")
    )
    file_contents = [
        path.read_text().splitlines() for path in tmp_path.glob("files/*/*/part-*")
    ]
    assert (
        file_contents
        == [[",".join(RAW_SCHEMAS["raw_payments"].names), *map(str, range(2, 101))]]
        * 12
    )


def test_csv_load_is_idempotent_and_accounts_for_every_line(spark, awkward, target):
    for _ in range(2):
        ingest.load_csv_sources(spark, awkward, target)
    version = Warehouse(spark, target).version()
    for name in BOOK_TABLES:
        skipped_lines = ("", ",".join(RAW_SCHEMAS[name].names))
        data_lines = [
            (file_name, text)
            for _, source, file_name, line_no, text in build_edge_case_book(seed=1)[
                "csv_lines"
            ]
            if source == name and line_no > 1 and text not in skipped_lines
        ]
        rejected = version.read(ingest.rejected_lines_table(name)).collect()
        assert version.read(name).count() + len(rejected) == len(data_lines)
        assert rejected and {(row.file_name, row.line_text) for row in rejected} <= set(
            data_lines
        )


def test_missing_extracts_directory_fails_without_committing(
    spark, worked, target, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no extract"):
        ingest.load_csv_sources(
            spark, worked, target, extracts=str(tmp_path / "nowhere")
        )
    assert Warehouse(spark, target).version().number == 0


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        "\\",
        "\\N",
        '\\"',
        "#x",
        "a\0b",
        "\ufeffa",
        ",",
        "🚚",
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -1.7976931348623157e308]
    temporal_values = (datetime(2024, 3, 31, 2, 30, 0, 1), day("0900-01-01"))
    rows = [(text, number, *temporal_values) for text in texts for number in numbers]
    rows += [(None, None, None, None)] * 2
    df = spark.createDataFrame(
        rows, "text string, number double, time timestamp_ntz, day date"
    )
    export.export_table(df, str(tmp_path / "export"))
    assert Counter(
        read_exported_csv(spark, str(tmp_path / "export"), df.schema).collect()
    ) == Counter(rows)


def test_lossy_export_is_not_published(spark, worked, target, monkeypatch):
    original_write = export.write_csv
    monkeypatch.setattr(
        export,
        "write_csv",
        lambda df, path: original_write(df.replace("Y8", None), path),
    )
    with pytest.raises(export.LossyExportError, match="raw_payments"):
        export.export_sources_csv(spark, worked, target)
    assert Warehouse(spark, target).version().marks == {}
