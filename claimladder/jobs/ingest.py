"""Load CSV extracts into typed raw tables, and quarantine malformed lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.operators.joins import union_by_name
from claimladder.operators.profiling import column_profile
from claimladder.operators.rules import row_conditions
from claimladder.session import run_concurrently
from claimladder.sources.csv_extracts import (
    restore_csv_files,
    read_csv,
    find_source_paths,
)
from claimladder.sources.files import unique_path
from claimladder.sources.schemas import BOOK_TABLES, RAW_SCHEMAS
from claimladder.sources.sizing import materialize_if_oversized, limit_partition_sizes
from claimladder.sources.warehouse import Draft, Version, Warehouse


def rejected_lines_table(name: str) -> str:
    return f"{name}_rejected_lines"


def _resolve_extracts_folder(book: Book, draft: Draft, extracts: str | None) -> str:
    """Return the `extracts` folder if given, otherwise a new folder of files restored from the archived `csv_lines`."""
    if extracts is None:
        extracts = unique_path(f"{draft.root}/extracts")
        restore_csv_files(book.source("csv_lines"), extracts)
    elif not any(
        find_source_paths(draft.spark, extracts, name) for name in BOOK_TABLES
    ):
        raise FileNotFoundError(f"{extracts} holds no extract of any raw table")
    return extracts


def load_extracts(
    book: Book,
    draft: Draft,
    extracts: str | None,
    dialect: str | None = None,
    is_watched: bool = False,
) -> str:
    """Overwrite the six raw tables and their quarantine tables, plus the calendar if it has an extract.

    Each file is parsed once; if `is_watched`, the same pass also counts row-level check failures. Returns the folder
    that the files were read from.
    """
    folder = _resolve_extracts_folder(book, draft, extracts)

    def load_table(name: str) -> None:
        quarantine_table = rejected_lines_table(name)
        draft.route(
            read_csv(
                draft.spark, folder, name, is_laid_out=extracts is None, dialect=dialect
            ),
            F.when(F.isnull("reason"), name).otherwise(quarantine_table),
            {
                name: RAW_SCHEMAS[name].names,
                quarantine_table: ["file_name", "line_text", "reason"],
            },
            watched=row_conditions(name) if is_watched else (),
        )

    table_names = (
        RAW_SCHEMAS
        if find_source_paths(draft.spark, folder, "raw_calendar")
        else BOOK_TABLES
    )
    with limit_partition_sizes(draft.spark):
        run_concurrently(
            draft.spark, [partial(load_table, name) for name in table_names]
        )
    return folder


def _get_load_metrics(version: Version, name: str) -> DataFrame:
    return column_profile(version.read(name)).select(
        F.lit(name).alias("source_name"),
        "column_name",
        F.col("n_rows").alias("n_loaded"),
        version.read(rejected_lines_table(name))
        .agg(F.count("*"))
        .scalar()
        .alias("n_rejected"),
        "n_null",
        "n_distinct",
    )


def load_csv_sources(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    extracts: str | None = None,
    dialect: str | None = None,
) -> DataFrame:
    """Load the CSV files in `extracts`, or the book's archived lines if omitted. Returns load metrics per column.

    The `dialect` is `lines`, with one record per line; `multiline`, with line breaks inside quotes; or `export`.
    By default it is `export` for folders that `export_sources_csv` wrote, and `lines` for all others.
    """
    with Warehouse.open(spark, target, "load_csv_sources").draft() as draft:
        folder = load_extracts(Book.at(spark, source), draft, extracts, dialect)
    loaded_tables = [
        name for name in RAW_SCHEMAS if find_source_paths(spark, folder, name)
    ]
    metrics = union_by_name(
        _get_load_metrics(draft, name) for name in loaded_tables or BOOK_TABLES
    )
    return (
        materialize_if_oversized(metrics) if loaded_tables else metrics.filter("false")
    )
