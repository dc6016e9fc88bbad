"""Tests for running jobs by name from the CLI."""

import pytest

from claimladder import cli
from claimladder.sources.warehouse import Warehouse


def test_every_entry_point_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and function.__doc__
        for name, function in cli.get_entry_points().items()
    )


def test_job_writes_tables_to_target(spark, worked, target, capsys):
    cli.main(["chain_ladder_ultimate", worked, "--target", target])
    assert "1320.0" in capsys.readouterr().out
    assert Warehouse(spark, target).read("chain_ladder_ultimate").count() == 3


def test_options_are_parsed_by_type(spark, worked, tmp_path):
    output = str(tmp_path / "schedule")
    cli.main(
        ["valuation_schedule", worked, "--cutoff", "2021-05-09", "--output", output]
    )
    assert sorted(row.dev_month for row in spark.read.parquet(output).collect()) == [
        0,
        1,
    ]


def test_exit_code_reflects_check_results(spark, worked, awkward):
    assert [
        cli.main(["source_checks", book_dir]) for book_dir in (worked, awkward)
    ] == [0, 1]


def test_prints_full_report_with_failures_first(spark, awkward, capsys):
    cli.main(["staging_checks", awkward])
    statuses = [
        line.split("|")[-2].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|stage_" in line
    ]
    assert len(statuses) == 63
    assert statuses == sorted(statuses, key=["error", "warn", "pass"].index)
