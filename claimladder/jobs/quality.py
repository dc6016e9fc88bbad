"""Run the declared data quality checks on sources, views and marts.

Row check failures of a stored relation are counted during the write. Only its keys and categories are read again.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs.marts import MartBuilder
from claimladder.operators.grading import Check, Relations, RowCheck, grade, verdict
from claimladder.operators.joins import union_by_name
from claimladder.operators.rules import SUITE, row_conditions
from claimladder.plans.views import countable_relations, staging_relations
from claimladder.session import run_concurrently
from claimladder.sources.files import unique_path
from claimladder.sources.observing import RowCheckObserver
from claimladder.sources.schemas import MARTS, RAW_SCHEMAS, STAGING_TABLE_NAMES
from claimladder.sources.scratch import checkpointed, materialized, scratch_folder
from claimladder.sources.sizing import limit_partition_sizes
from claimladder.sources.warehouse import Draft, Version, Warehouse

Suite = Mapping[str, Mapping[str, Sequence[Check]]]

# Maps a relation name to the failure counts observed while it was written, keyed by condition.
MetricsLookup = Callable[[str], Mapping[str, int]]


def _no_observed_metrics(_: str) -> Mapping[str, int]:
    return {}


def build_metrics_lookup(
    version: Version, tables: Mapping[str, str], mart_prefix: str = ""
) -> MetricsLookup:
    """Build a lookup of observed failure counts for the marts, the sources in `tables` and their staging views."""
    table_names = {
        **tables,
        **{STAGING_TABLE_NAMES[name]: table for name, table in tables.items()},
    }
    table_names |= {name: mart_prefix + name for name in MARTS}
    return lambda relation: (
        version.failures(table_names[relation]) if relation in table_names else {}
    )


def run_checks(
    spark: SparkSession,
    relations: Relations,
    suite: Suite = SUITE,
    observed: MetricsLookup = _no_observed_metrics,
) -> DataFrame:
    """Evaluate every check in a suite, which maps layers to relations to checks.

    Relations are checked concurrently. A source that staging leaves unchanged is checked in one pass for both layers.
    """
    checks_by_df: dict[int, dict[str, Sequence[Check]]] = {}
    layers = {}
    for layer, layer_checks in suite.items():
        for name, relation_checks in layer_checks.items():
            checks_by_df.setdefault(id(relations[name]), {})[name] = relation_checks
            layers[name] = layer

    def evaluate(checks: Mapping[str, Sequence[Check]]) -> DataFrame:
        return checkpointed(grade(checks, relations, observed(next(iter(checks)))))

    with limit_partition_sizes(spark):
        report = union_by_name(
            run_concurrently(
                spark, [partial(evaluate, checks) for checks in checks_by_df.values()]
            )
        )
    layer_map = F.from_json(F.lit(json.dumps(layers)), "map<string,string>")
    return report.select(layer_map[F.col("relation")].alias("layer"), "*").coalesce(1)


def _get_raw_relations(book: Book) -> dict[str, DataFrame]:
    return {name: book.source(name) for name in RAW_SCHEMAS}


def _check_intermediate(spark: SparkSession, book: Book) -> DataFrame:
    """Run the checks on the intermediate views.

    `claim_base` is materialized because it has several kinds of checks and is the parent of four relations.
    """
    relations = countable_relations(book)
    checks = SUITE["intermediate"]
    conditions = [
        check.condition for check in checks["claim_base"] if isinstance(check, RowCheck)
    ]
    observer = RowCheckObserver(relations["claim_base"].drop("claim_key"), conditions)
    relations["claim_base"] = materialized(observer.rows)
    failures = {"claim_base": observer.failures()}
    return run_checks(
        spark, relations, {"intermediate": checks}, lambda name: failures.get(name, {})
    )


def _check_marts(
    spark: SparkSession, marts: Callable[[], Relations], observed: MetricsLookup
) -> DataFrame:
    return run_checks(spark, marts(), {"mart": SUITE["mart"]}, observed)


def check_inputs(
    spark: SparkSession, book: Book, observed: MetricsLookup = _no_observed_metrics
) -> DataFrame:
    """Run the source and staging checks, which can be evaluated on any book."""
    relations = {**_get_raw_relations(book), **staging_relations(book)}
    return run_checks(
        spark,
        relations,
        {layer: SUITE[layer] for layer in ("source", "staging")},
        observed,
    )


def check_book(
    spark: SparkSession,
    book: Book,
    marts: Callable[[], Relations],
    observed: MetricsLookup = _no_observed_metrics,
) -> DataFrame:
    """Run the full suite on a book and its marts. Sources and views are checked while `marts` builds the marts.

    If the calendar has a duplicate month or a missing date, nothing downstream of staging can be built. The report
    then stops at staging and contains an error.
    """
    if not book.calendar.is_sound:
        report = check_inputs(spark, book, observed)
        if not verdict(report.filter("relation = 'raw_calendar'")).first().passed:
            return report
    steps = [
        partial(check_inputs, spark, book, observed),
        partial(_check_intermediate, spark, book),
        partial(_check_marts, spark, marts, observed),
    ]
    return union_by_name(run_concurrently(spark, steps)).coalesce(1)


def store_report(draft: Draft, report: DataFrame) -> DataFrame:
    stored_tables = draft.replace_all(
        {"quality_report": report, "quality_verdict": verdict(report)}
    )
    return stored_tables["quality_report"]


def _prepare_temp_marts(
    spark: SparkSession, book: Book
) -> tuple[Callable[[], Relations], MetricsLookup]:
    """Return a function that builds temporary marts for checking, and a lookup of the metrics observed in that build.

    The marts are written to a scratch warehouse, so published marts are unaffected.
    """
    draft = Draft(Warehouse(spark, unique_path(scratch_folder(spark))).version())
    return MartBuilder(book, draft, is_watched=True).store_all, build_metrics_lookup(
        draft, {}
    )


def _run_layer_checks(
    spark: SparkSession, layer: str, relations: Relations
) -> DataFrame:
    return run_checks(spark, relations, {layer: SUITE[layer]}).drop("layer")


def source_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the 19 key checks on the raw sources."""
    return _run_layer_checks(
        spark, "source", _get_raw_relations(Book.at(spark, source))
    )


def staging_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the 63 checks on the staging views."""
    return _run_layer_checks(
        spark, "staging", staging_relations(Book.at(spark, source))
    )


def intermediate_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the 40 checks on the intermediate views, including the claim-by-month spine."""
    return _check_intermediate(spark, Book.at(spark, source)).drop("layer")


def mart_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the 24 checks on temporary marts built from the book."""
    return _check_marts(
        spark, *_prepare_temp_marts(spark, Book.at(spark, source))
    ).drop("layer")


def store_checked_sources(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the seven raw tables into the warehouse and evaluate their row checks in the same pass.

    These are the source and staging checks for missing values, negative amounts and reversed dates, except on the three
    columns that staging derives or renames. No table is scanned twice, so they add almost no cost to a load.
    The report is stored in the same commit, as `load_report`.
    """
    book = Book.at(spark, source)
    suite = {"source": {}, "staging": {}}
    table_conditions = {name: row_conditions(name) for name in RAW_SCHEMAS}
    for name, conditions in table_conditions.items():
        for layer, relation in [
            ("source", name),
            ("staging", STAGING_TABLE_NAMES[name]),
        ]:
            row_checks = [
                check for check in SUITE[layer][relation] if isinstance(check, RowCheck)
            ]
            suite[layer][relation] = [
                check for check in row_checks if check.condition in conditions
            ]
    with Warehouse.open(spark, target, "store_checked_sources").draft() as draft:
        writes = [
            partial(
                draft.replace, name, book.source(name), watched=table_conditions[name]
            )
            for name in RAW_SCHEMAS
        ]
        stored_book = book.with_sources(
            dict(zip(RAW_SCHEMAS, run_concurrently(spark, writes)))
        )
        relations = {
            **_get_raw_relations(stored_book),
            **staging_relations(stored_book),
        }
        observed = build_metrics_lookup(draft, {name: name for name in RAW_SCHEMAS})
        return draft.replace(
            "load_report", run_checks(spark, relations, suite, observed)
        )


def quality_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all 146 checks and store the report with an overall verdict, which fails on any error."""
    book = Book.at(spark, source)
    report = check_book(spark, book, *_prepare_temp_marts(spark, book))
    with Warehouse.open(spark, target, "quality_report").draft() as draft:
        return store_report(draft, report)
