"""Run a book's publishing cycle (initial build, feed merges, validated rebuild) and report what readers see."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs import catalog, feeds
from claimladder.jobs.marts import MartBuilder, control_figures
from claimladder.jobs.publishing import publish_if_valid
from claimladder.operators.joins import union_by_name
from claimladder.session import run_concurrently
from claimladder.sources.schemas import RAW_SCHEMAS
from claimladder.sources.scratch import materialized
from claimladder.sources.sizing import copy_partition_sizing
from claimladder.sources.warehouse import Version, Warehouse

_SOURCE_TABLES = {name: name for name in RAW_SCHEMAS} | feeds.MERGED_TABLES


def _read_stored_book(version: Version) -> Book:
    return feeds.MergedBook(Book(version.read), version)


def store_and_publish(warehouse: Warehouse, source: str, namespace: str | None) -> str:
    """Write and publish a book's sources and marts in a single commit, and return the namespace."""
    book = Book.at(warehouse.spark, source)
    namespace = catalog.resolve_namespace(warehouse, namespace)
    with warehouse.draft() as draft:
        feeds.reset_tables(book, draft, feeds.FEEDS)
        draft.replace_all(
            {
                name: book.source(name)
                for name in RAW_SCHEMAS
                if name not in feeds.MERGED_TABLES
            }
        )
        MartBuilder(_read_stored_book(draft), draft).store_all()
        catalog.publish_on_commit(draft, namespace, source, _SOURCE_TABLES)
    return namespace


def _merge_feeds(book: Book, warehouse: Warehouse) -> None:
    for month in feeds.list_pending_months(book, warehouse.version(), feeds.FEEDS):
        with warehouse.draft() as draft:
            feeds.merge_month(book, draft, feeds.FEEDS, month)


def _refresh_triangle(_: Book, warehouse: Warehouse) -> None:
    with warehouse.draft() as draft:
        MartBuilder(_read_stored_book(draft), draft).store("incurred_triangle")


def _rebuild_if_valid(_: Book, warehouse: Warehouse) -> None:
    publish_if_valid(_read_stored_book(warehouse.version()), warehouse)


def read_published_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return row counts and control totals for the 19 relations, read from the catalog in a fresh session."""
    reader = spark.newSession()
    copy_partition_sizing(reader, spark)

    def compute_totals(layer: str, name: str) -> DataFrame:
        return control_figures(
            reader, layer, {name: reader.table(f"{namespace}.{name}")}
        )

    relations = [
        (layer, name) for layer, names in catalog.LAYERS.items() for name in names
    ]
    totals = run_concurrently(
        reader, [partial(compute_totals, *relation) for relation in relations]
    )
    return materialized(union_by_name(totals).coalesce(1), spark)


def publish_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Publish views and marts to the catalog in four stages, and return the control totals readers see after each.

    The stages are: write the sources and build everything; merge the feeds; refresh only the incurred triangle; and
    rebuild all marts unless a check reports an error. Views reflect source changes immediately, while each mart shows its
    last published build. Every run restarts from the raw tables. The default namespace is derived from the target.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "publish_catalog")
    namespace = store_and_publish(warehouse, source, namespace)
    totals = [read_published_totals(spark, namespace)]
    for stage in (_merge_feeds, _refresh_triangle, _rebuild_if_valid):
        stage(book, warehouse)
        totals.append(read_published_totals(spark, namespace))
    return union_by_name(
        df.select(F.lit(stage_num).alias("stage"), "*")
        for stage_num, df in enumerate(totals, 1)
    )
