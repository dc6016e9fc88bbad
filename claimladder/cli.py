"""Run any job or analysis by name: `python -m claimladder <name> <source> [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from claimladder.jobs import (
    analyzing,
    catalog_cycle,
    closing,
    dictionary,
    export,
    feeds,
    history,
    ingest,
    key_index,
    marts,
    movement,
    payments,
    publishing,
    quality,
    refresh,
    violations,
)
from claimladder.models import (
    bootstrap,
    cash_flows,
    claim_development,
    credibility,
    frequency,
    learning_curve,
    reopening,
    reserve_risk,
    severity,
)
from claimladder.operators.grading import PASS, verdict
from claimladder.plans import handling, portfolio, reserving, stewardship, views
from claimladder.session import build_session
from claimladder.streaming import approvals, claims, triangle
from claimladder.streaming import payments as payment_streams

_MODULES = (
    *(
        ingest,
        marts,
        quality,
        refresh,
        publishing,
        export,
        feeds,
        payments,
        closing,
        history,
        movement,
        catalog_cycle,
    ),
    *(dictionary, analyzing, key_index, violations),
    *(views, reserving, portfolio, handling, stewardship),
    *(payment_streams, triangle, claims, approvals),
    *(frequency, severity, credibility, learning_curve, claim_development, reopening),
    *(bootstrap, reserve_risk, cash_flows),
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are `spark` and `source`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimladder", description="Loss reserving on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="name", required=True)
    for name, function in get_entry_points().items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or catalog:<namespace>"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in list(inspect.signature(function).parameters.values())[2:]:
            param_type = (typing.get_args(param.annotation) or [param.annotation])[0]
            converter = date.fromisoformat if param_type is date else param_type
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=converter,
                default=param.default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the result is a report with a check in error, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("name")
    output = options.pop("output")
    logging.basicConfig()
    logging.getLogger("claimladder").setLevel(logging.INFO)
    result = get_entry_points()[name](build_session(), **options)
    if result is None:
        return 0
    is_report = "n_failures" in result.columns
    if output:
        result.write.parquet(output)
    elif is_report:
        result.orderBy(result.status == PASS, "status", "relation").show(
            result.count(), truncate=False
        )
    else:
        result.show(50, truncate=False)
    return int(is_report and not verdict(result).first().passed)
