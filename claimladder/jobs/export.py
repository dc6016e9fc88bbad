"""Export the raw tables as CSV and verify that the round trip is lossless."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs.ingest import load_csv_sources
from claimladder.operators.joins import union_by_name
from claimladder.operators.profiling import column_profile, fingerprint
from claimladder.session import run_concurrently
from claimladder.sources.csv_exchange import read_exported_csv, write_csv
from claimladder.sources.files import unique_path
from claimladder.sources.schemas import RAW_SCHEMAS
from claimladder.sources.scratch import checkpointed
from claimladder.sources.sizing import limit_partition_sizes
from claimladder.sources.warehouse import Warehouse

EXPORT_FOLDER_MARK = "csv_export"


class LossyExportError(RuntimeError):
    """Raised when an exported table does not match the original after being read back."""


def export_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new CSV directory and return a column profile. One read both verifies and profiles the files."""
    write_csv(rows, folder)
    exported_df = read_exported_csv(rows.sparkSession, folder, rows.schema)
    with limit_partition_sizes(rows.sparkSession):
        profile = checkpointed(column_profile(exported_df, fingerprint(exported_df)))
    if profile.first().fingerprint != rows.agg(fingerprint(rows)).first().fingerprint:
        raise LossyExportError(f"{folder} does not hold the rows that were written")
    return profile.drop("fingerprint")


def export_sources_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the seven raw tables to separate directories, and return per-column counts from the exported files.

    The warehouse's `csv_export` mark points to the current export and is updated only after every table is verified.
    """
    book = Book.at(spark, source)
    with Warehouse.open(spark, target, "export_sources_csv").draft() as draft:
        folder = draft.marks[EXPORT_FOLDER_MARK] = unique_path(f"{draft.root}/exports")
        export_tasks = [
            partial(export_table, book.source(name), f"{folder}/{name}")
            for name in RAW_SCHEMAS
        ]
        profiles = zip(RAW_SCHEMAS, run_concurrently(spark, export_tasks))
    return union_by_name(
        profile.select(F.lit(name).alias("source_name"), "*")
        for name, profile in profiles
    )


def reload_exported_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Test a restore by exporting the raw tables, loading the files as extracts and verifying every row.

    The strict loader splits each file across tasks, even when comments contain line breaks. Returns the load counts.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "reload_exported_csv")
    folder = unique_path(f"{warehouse.root}/exports")
    run_concurrently(
        spark,
        [
            partial(write_csv, book.source(name), f"{folder}/{name}")
            for name in RAW_SCHEMAS
        ],
    )
    load_counts = load_csv_sources(spark, source, warehouse.root, extracts=folder)

    def verify_round_trip(name: str) -> None:
        expected, actual = (
            df.agg(fingerprint(df)).first()
            for df in (book.source(name), warehouse.read(name))
        )
        if expected != actual:
            raise LossyExportError(
                f"{folder}/{name} does not load as the rows that were written"
            )

    run_concurrently(spark, [partial(verify_round_trip, name) for name in RAW_SCHEMAS])
    return load_counts
