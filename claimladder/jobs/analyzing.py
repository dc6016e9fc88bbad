"""Register a book's source tables and compute the statistics used to plan queries on `catalog:<namespace>`."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimladder.jobs import catalog
from claimladder.session import run_concurrently
from claimladder.sources import files, names, statistics
from claimladder.sources.readers import CATALOG_PREFIX, find_source_path
from claimladder.sources.schemas import RAW_SCHEMAS
from claimladder.sources.warehouse import Warehouse

_STATISTICS_COLUMNS = (
    "source_name",
    "col_name",
    "n_rows",
    "num_nulls",
    "data_type",
    "min",
    "max",
)


def register_sources(warehouse: Warehouse, source_dir: str, namespace: str) -> None:
    """Register a directory's raw tables as external tables. Fail if a table name belongs to another owner."""
    spark, tables = warehouse.spark, {}
    for name in RAW_SCHEMAS:
        path = files.qualify_path(spark, find_source_path(spark, source_dir, name))
        if files.literal(path) != path:
            raise ValueError(f"Spark would take the location {path} for a pattern.")
        tables[f"{namespace}.{name}"] = files.quote_sql_string(
            path
        ), names.own_properties(spark, f"{namespace}.{name}")
    names.create_namespace(spark, namespace, warehouse.root)
    owner_property = names.format_sql_properties(
        {names.OWNER: names.get_owner_id(warehouse.root)}
    )
    for table, (location, is_registered) in tables.items():
        if is_registered:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            spark.sql(
                f"CREATE TABLE {table} USING parquet LOCATION {location} TBLPROPERTIES ({owner_property})"
            )


def _analyze_table(
    spark: SparkSession, namespace: str, name: str
) -> list[dict[str, str]]:
    table = f"{namespace}.{name}"
    columns = RAW_SCHEMAS[name].names
    statistics.analyze_table(spark, table, columns)
    table_stats = {
        "source_name": name,
        "n_rows": str(statistics.get_catalog_row_count(spark, table)),
    }
    return [
        table_stats | statistics.get_column_statistics(spark, table, column)
        for column in columns
    ]


def analyze_sources(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Compute row counts and column statistics for the raw tables, store them in the catalog and return them.

    Tables in a directory are first registered in `namespace`; catalog tables are analyzed under their existing names.
    The result contains each column's null count and its numeric or date range. Rerun this after each load.
    """
    warehouse = Warehouse.open(spark, target, "analyze_sources")
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        namespace = source.removeprefix(CATALOG_PREFIX)
    else:
        register_sources(
            warehouse,
            source,
            namespace := catalog.resolve_namespace(warehouse, namespace),
        )
    stats = sum(
        run_concurrently(
            spark,
            [partial(_analyze_table, spark, namespace, name) for name in RAW_SCHEMAS],
        ),
        [],
    )
    stats_df = spark.createDataFrame(
        pa.Table.from_pylist(
            stats, pa.schema(dict.fromkeys(_STATISTICS_COLUMNS, pa.string()))
        )
    )
    is_temporal = "data_type RLIKE '^(date|timestamp)'"
    report_df = stats_df.coalesce(1).selectExpr(
        "source_name",
        "col_name AS column_name",
        "bigint(n_rows) AS n_rows",
        "bigint(num_nulls) AS n_null",
        *(
            f"double(IF({is_temporal}, NULL, `{bound}`)) AS {bound}_number"
            for bound in ("min", "max")
        ),
        *(
            f"date(IF({is_temporal}, `{bound}`, NULL)) AS {bound}_date"
            for bound in ("min", "max")
        ),
    )
    return warehouse.write_table("source_statistics", report_df)
