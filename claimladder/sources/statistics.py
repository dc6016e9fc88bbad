"""Compute and read a table's row count and column statistics in the catalog.

Without them, Spark estimates table size from file sizes, which compression can make 100x smaller than the in-memory
size. With them, the decision to broadcast a lookup table is based on its row count and row width.
"""

import re
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from claimladder.session import set_conf_if_unset


def analyze_table(spark: SparkSession, table: str, columns: Sequence[str]) -> None:
    """Compute statistics for a table and the given columns in one pass, and store them in the catalog."""
    spark.catalog.refreshTable(table)
    spark.sql(
        f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(f'`{name}`' for name in columns)}"
    )


def get_catalog_row_count(spark: SparkSession, table: str) -> int | None:
    """Return the catalog row count, or None if there are no statistics. Spark reports 0 if only the size is known."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    match = re.search(r"(\d+) rows", details.get("Statistics", ""))
    return match and int(match[1])


def get_column_statistics(
    spark: SparkSession, table: str, column: str
) -> dict[str, str]:
    """Return any stored `min`, `max`, `num_nulls`, `distinct_count`, `avg_col_len` and `max_col_len`, as strings."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table} `{column}`").collect()
    return {name: value for name, value in details if value != "NULL"}


def enable_row_count_planning(spark: SparkSession, table: str) -> None:
    """Let the optimizer use a table's catalog row count, if it exists and is not stale.

    Adding files to a table's directory leaves the count too low, which makes a broadcast unsafe. NOSCAN refreshes the
    size without reading rows: it is a no-op if the files are unchanged and drops the count otherwise. Table formats
    that maintain their own statistics reject the command.
    """
    if get_catalog_row_count(spark, table) is not None:
        with suppress(AnalysisException):
            spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")
        set_conf_if_unset(spark, "spark.sql.cbo.planStats.enabled", True)
