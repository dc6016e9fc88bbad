"""Store a large table bucketed and sorted by key, and partitioned by month if the key includes a date.

A join on the key can read such a table without a shuffle or a sort. Spark stores bucketing metadata in the catalog,
so a table is registered temporarily. It is an external table, so dropping it does not delete any files.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimladder.operators.joins import fits_broadcast
from claimladder.session import set_conf_if_unset
from claimladder.sources import files

ROWS_PER_FILE = 2_000_000
MAX_BUCKETS = 100_000
MAX_HOT_KEYS = 10_000

# Maximum number of keys per task in a shuffle hash join, whose hash table cannot spill to disk.
MAX_HASHED_KEYS = 2_000_000

MONTH = "stored_month"
SORTED = "sorted"
HOT = "hot"

_SAMPLES_PER_HOT_KEY = 100

# A DataFrame of keys and a join type: `left_semi` keeps matching rows and `left_anti` excludes them.
KeyFilter = tuple[DataFrame, str]


@dataclass(frozen=True)
class Buckets:
    """A folder's bucket layout. `months` are YYYYMM (0 for null dates), and `parts` are the non-empty subfolders."""

    keys: list[str]
    count: int
    month_of: str | None
    months: list[int]
    parts: list[str]

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        folder: str,
        keys: Sequence[str],
        month_of: str | None = None,
    ) -> "Buckets":
        """Write one sorted file per bucket and month, deriving the number of buckets from the row count.

        Buckets cannot be salted, so hot keys with over half a file of rows are written separately, without a shuffle.
        """
        spark = rows.sparkSession
        month_col = _to_year_month(month_of or "date(NULL)")
        rows_per_month = dict(rows.groupBy(month_col).count().collect())
        n_files = (
            min(math.ceil(sum(rows_per_month.values()) / ROWS_PER_FILE), MAX_BUCKETS)
            or 1
        )
        files_per_month = math.ceil(
            max(rows_per_month.values(), default=0) / ROWS_PER_FILE
        )
        n_buckets = min(
            max(files_per_month, spark.sparkContext.defaultParallelism), n_files
        )
        parts = [SORTED]
        if n_files > 1 and (hot_key_hashes := _find_hot_key_hashes(rows, keys)):
            is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
            rows.filter(is_hot).write.parquet(f"{folder}/{HOT}")
            rows, parts = rows.filter(~is_hot), [SORTED, HOT]
        if month_of:
            repartitioned_df = rows.select("*", month_col).repartition(
                n_files, MONTH, F.pmod(F.hash(*keys), F.lit(n_buckets))
            )
            writer = repartitioned_df.write.partitionBy(MONTH)
        else:
            writer = rows.repartition(n_buckets, *keys).write
        with _temporary_table_name(spark) as name:
            writer.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
                name, format="parquet", path=f"{folder}/{SORTED}"
            )
        non_empty_parts = [
            part for part in parts if files.size(spark, f"{folder}/{part}")
        ]
        return cls(
            list(keys), n_buckets, month_of, sorted(rows_per_month), non_empty_parts
        )

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        months: Iterable[date] | None = None,
        filters: Sequence[KeyFilter] = (),
    ) -> DataFrame:
        """Read the rows that pass the key filters, pruning partitions by `months` and by the semi-join keys."""
        set_conf_if_unset(
            spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", True
        )
        df = _read_bucketed_table(spark, self._definition(folder, schema))
        selected_months = self._wanted_months(months, filters)
        if selected_months != self.months:
            df = df.filter(F.col(MONTH).isin(selected_months))
        for keys_df, join_type in filters:
            df = df.join(
                self._dealt_to_buckets(keys_df, selected_months), self.keys, join_type
            )
        df = df.select(*schema.names)
        if HOT not in self.parts:
            return df
        hot_df = spark.read.schema(schema).parquet(f"{folder}/{HOT}")
        hot_keys_df = hot_df.select(*self.keys).distinct()
        for keys_df, join_type in filters:
            hot_df = hot_df.join(
                F.broadcast(hot_keys_df.join(keys_df, self.keys, "left_semi")),
                self.keys,
                join_type,
            )
        return df.unionByName(hot_df)

    def register(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        properties: str,
    ) -> None:
        """Register the sorted subfolder as a persistent table so that SQL queries can also use its bucketing."""
        _create_table(
            spark,
            name,
            f"{self._definition(folder, schema)} TBLPROPERTIES ({properties})",
        )

    def _definition(self, folder: str, schema: StructType) -> str:
        key_columns = ", ".join(f"`{key}`" for key in self.keys)
        partition_clause = f"PARTITIONED BY ({MONTH} int)" if self.month_of else ""
        bucket_clause = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.count} BUCKETS"
        location = files.quote_sql_string(f"{folder}/{SORTED}")
        return f"({schema.toNullable().toDDL()}) USING parquet {partition_clause} {bucket_clause} LOCATION {location}"

    def _wanted_months(
        self, months: Iterable[date] | None, filters: Sequence[KeyFilter]
    ) -> list[int]:
        selected_months = set(self.months)
        if self.month_of and months is not None:
            selected_months &= {month.year * 100 + month.month for month in months}
        for keys_df, join_type in filters:
            if self.month_of and join_type == "left_semi":
                selected_months &= {
                    row[MONTH]
                    for row in keys_df.select(_to_year_month(self.month_of))
                    .distinct()
                    .collect()
                }
        return sorted(selected_months)

    def _dealt_to_buckets(self, keys: DataFrame, months: list[int]) -> DataFrame:
        """Broadcast the filter keys if they fit, or repartition them to match the table's buckets.

        Single-file buckets use a sort-merge join. Buckets spanning several months are unsorted, so they use a shuffle
        hash join. Only corrections fall in the stored months; if even those are too many to hash, use sort-merge.
        """
        if fits_broadcast(keys):
            return F.broadcast(keys)
        if not self.month_of:
            return keys.repartition(self.count, *self.keys)
        keys = keys.filter(_to_year_month(self.month_of).isin(months))
        join_hint = (
            "shuffle_hash" if keys.count() <= self.count * MAX_HASHED_KEYS else "merge"
        )
        return keys.repartition(self.count, *self.keys).hint(join_hint)


def _to_year_month(day: str) -> Column:
    return F.expr(f"nvl(year({day}) * 100 + month({day}), 0)").alias(MONTH)


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys found in a sample. Sampling error only affects where rows are stored."""
    sample_fraction = min(2 * _SAMPLES_PER_HOT_KEY / ROWS_PER_FILE, 1.0)
    key_counts_df = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
    )
    hot_keys_df = key_counts_df.filter(
        F.col("count") > sample_fraction * ROWS_PER_FILE / 2
    )
    return [
        row["hash"]
        for row in hot_keys_df.orderBy(F.desc("count"), "hash").take(MAX_HOT_KEYS)
    ]


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"{spark.catalog.currentDatabase()}.claimladder_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _create_table(spark: SparkSession, name: str, definition: str) -> None:
    """Create a table whose month partitions are discovered from its folder, so the catalog need not track them."""
    ddl_session = spark.newSession()
    ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", False)
    ddl_session.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")


@lru_cache(maxsize=16)
def _read_bucketed_table(spark: SparkSession, definition: str) -> DataFrame:
    """Read a bucketed table. Folders are immutable once written, so the file listing is safe to cache."""
    with _temporary_table_name(spark) as name:
        _create_table(spark, name, definition)
        return spark.table(name)
