"""Versioned Parquet tables with atomic commits and snapshot isolation.

Every write goes to a new folder. A numbered JSON manifest under `_versions` lists each table's folders,
along with the `marks` that record job progress. Creating the manifest is the only step visible to readers,
so a job that fails before then has no effect and can safely be rerun. Nothing is overwritten or deleted,
so earlier versions stay readable. The catalog is synced after each commit.
"""

import copy
import json
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimladder.operators.joins import fits_broadcast, lookup_join, union_by_name
from claimladder.operators.upserts import latest_per_key
from claimladder.session import SETTINGS, overridden, run_concurrently
from claimladder.sources import files, names
from claimladder.sources.buckets import SORTED, Buckets
from claimladder.sources.observing import RowCheckObserver
from claimladder.sources.scratch import get_checkpoint_dir

# Compaction thresholds for a table's pending upsert batches and appended folders.
MAX_PENDING_BATCHES = 12
MAX_FOLDERS = 16

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

logger = logging.getLogger(__name__)


class ConcurrentCommit(RuntimeError):
    """Raised when another writer has committed since this draft was created."""


class Version:
    """A consistent snapshot of a warehouse."""

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._state = state
        self.number: int = state["number"]
        self.tables: dict[str, dict[str, Any]] = state["tables"]
        self.marks: dict[str, Any] = state["marks"]

    def read(
        self,
        name: str,
        *,
        keys: DataFrame | None = None,
        months: Iterable[date] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to `keys`, a DataFrame of its upsert key columns.

        `months` is a pruning hint: a table partitioned by month skips other months, but callers must still filter.
        """
        if name not in self.tables:
            raise LookupError(f"No table {name} has been stored in {self.root}")
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        parts = []
        filters = [] if keys is None else [(keys.distinct(), "left_semi")]
        if table.get("batches"):
            filters.append((self._batches(name).select(*table["keys"]), "left_anti"))
        if "history" in table:
            folder = f"{self.root}/{table['history']}"
            parts.append(
                Buckets(**table["layout"]).read(
                    self.spark, folder, schema, months, filters
                )
            )
        if table["folders"] or not parts:
            rows = self._scan(table["folders"], schema)
            for filter_keys, how in filters:
                rows = lookup_join(
                    rows, filter_keys, filter_keys.columns, schema.names, how
                ).select(*schema.names)
            parts.append(rows)
        if table.get("batches"):
            parts.append(self._changes(name, keys))
        return union_by_name(parts)

    def folders(self, name: str) -> list[str]:
        """Return all folders referenced by this version of a table, regardless of age, oldest first."""
        table = self.tables[name]
        folders = (table.get("history"), *table["folders"], *table.get("batches", ()))
        return [f"{self.root}/{folder}" for folder in folders if folder]

    def failures(self, name: str) -> dict[str, int]:
        """Return the failure count of each check that was observed on all of the table's rows at write time."""
        return self.tables.get(name, {}).get("failures", {})

    def history_name(self, name: str, namespace: str) -> str | None:
        """Return the qualified catalog name for a table's bucketed data, or None if it is not bucketed."""
        folder = self.tables.get(name, {}).get("history")
        return folder and f"{namespace}.history_{folder[-12:]}"

    def register_history(self, name: str, namespace: str, properties: str) -> None:
        table = self.tables[name]
        folder = f"{self.root}/{table['history']}"
        schema = StructType.fromJson(table["schema"])
        Buckets(**table["layout"]).register(
            self.spark, self.history_name(name, namespace), folder, schema, properties
        )

    def sql(self, name: str, namespace: str | None = None) -> str:
        """Build a SQL query equivalent to `read`, for use as a catalog view definition.

        The query avoids shuffling bucketed data that has been registered in `namespace`.
        """
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        columns = ", ".join(f"`{field.name}`" for field in schema)
        nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
        scans = (
            [files.build_parquet_relation_sql(self.root, table["folders"])]
            if table["folders"]
            else []
        )
        for part in table.get("layout", {}).get("parts", ()):
            path_scan = files.build_parquet_relation_sql(
                self.root, [f"{table['history']}/{part}"]
            )
            scans.append(
                self.history_name(name, namespace)
                if namespace and part == SORTED
                else path_scan
            )
        base_sql = (
            " UNION ALL ".join(f"SELECT {columns} FROM {scan}" for scan in scans)
            or f"SELECT {nulls} WHERE false"
        )
        if not table.get("batches"):
            return base_sql
        keys = ", ".join(f"`{key}`" for key in table["keys"])
        return f"""WITH batches AS (SELECT * FROM {files.build_parquet_relation_sql(self.root, table["batches"])})
            SELECT {columns} FROM ({base_sql}) AS stored ANTI JOIN batches USING ({keys}) UNION ALL
            SELECT latest.* FROM (SELECT max_by(struct({columns}), _version) AS latest FROM batches GROUP BY {keys})"""

    def _batches(self, name: str) -> DataFrame:
        table = self.tables[name]
        return self._scan(
            table["batches"],
            StructType.fromJson(table["schema"]).add("_version", "long"),
        )

    def _changes(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key from the pending upsert batches."""
        table = self.tables[name]
        changes = self._batches(name)
        if keys is not None:
            changes = changes.join(keys.distinct(), keys.columns, "left_semi")
        if len(table["batches"]) > 1:
            changes = latest_per_key(changes, table["keys"], "_version")
        return changes.drop("_version")

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return self.spark.read.schema(schema).parquet(
            *(files.literal(f"{self.root}/{folder}") for folder in folders)
        )


class Draft(Version):
    """The next, uncommitted version. Its changes are visible only to its writer until `commit`."""

    def __init__(self, base: Version):
        super().__init__(
            base.spark,
            base.root,
            {**copy.deepcopy(base._state), "number": base.number + 1},
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str] = (),
        month_of: str | None = None,
        watched: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table, and return the written rows.

        A large table with upsert `keys` is bucketed, sorted and partitioned by the month of `month_of`, a date column
        among the keys. This requires a root without glob characters, which Spark does not support in a table
        location. Any other table is written in one pass, which also counts the `failures` of the `watched` checks.
        """
        table = {
            "schema": rows.schema.jsonValue(),
            "keys": list(keys),
            "month_of": month_of,
        }
        if keys and files.literal(self.root) == self.root and not fits_broadcast(rows):
            folder = files.unique_path(name)
            layout = Buckets.write(rows, f"{self.root}/{folder}", keys, month_of)
            self.tables[name] = table | {
                "folders": [],
                "history": folder,
                "layout": asdict(layout),
            }
        else:
            observer = RowCheckObserver(rows, watched)
            self.tables[name] = table | {
                "folders": [self._write(name, observer.rows)],
                "failures": observer.failures(),
            }
        return self.read(name)

    def create(self, name: str, columns: str) -> None:
        """Create an empty table from a DDL schema, replacing any existing table."""
        self.tables[name] = {
            "schema": StructType.fromDDL(columns).jsonValue(),
            "folders": [],
        }

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace independent tables concurrently."""
        written = run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )
        return dict(zip(tables, written))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to a table, and return only the newly written rows."""
        folder = self._write(name, rows)
        self._add(name, rows.schema, [folder], {})
        return self._scan([folder], rows.schema)

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        tables: Mapping[str, Sequence[str]],
        append: bool = False,
        watched: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Route rows to multiple tables in one pass, and return the rows written to each.

        `destination` gives each row's target table, and `tables` maps each table to its columns. The same pass counts
        the `failures` of the `watched` checks for the first table.
        """
        folder = files.unique_path(first_table := next(iter(tables)))
        observer = RowCheckObserver(
            rows.withColumn("destination", destination),
            watched,
            among=f"destination = '{first_table}'",
        )
        # Concurrent file writers save each task from sorting its rows by destination.
        with overridden(
            rows.sparkSession,
            {_MAX_FILE_WRITERS_CONF: SETTINGS[_MAX_FILE_WRITERS_CONF]},
        ):
            observer.rows.write.partitionBy("destination").parquet(
                f"{self.root}/{folder}"
            )
        rows_by_table = {}
        for name, columns in tables.items():
            schema = StructType([rows.schema[column] for column in columns])
            partition_path = f"{folder}/destination={name}"
            folders = (
                [partition_path]
                if files.exists(self.spark, f"{self.root}/{partition_path}")
                else []
            )
            if not append:
                self.tables.pop(name, None)
            self._add(
                name,
                schema,
                folders,
                observer.failures() if name == first_table else {},
            )
            rows_by_table[name] = self._scan(folders, schema)
        return rows_by_table

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a batch, replacing all existing rows with a matching key, and return the written batch.

        The batch must have unique, non-null keys. Only the batch is written, so the cost does not
        grow with the table; pending batches are merged on read.
        """
        if name not in self.tables:
            return self.replace(name, batch)
        if len(self.tables[name].get("batches", ())) >= MAX_PENDING_BATCHES:
            self._merge_batches(name)
        table = self.tables[name]
        pending_batches = table.get("batches", [])
        folder = self._write(
            name, batch.withColumn("_version", F.lit(len(pending_batches)).cast("long"))
        )
        table.update(keys=list(keys), batches=[*pending_batches, folder], failures={})
        return self._scan([folder], batch.schema)

    def compact(self, name: str) -> None:
        """Compact a table, including its appends and upserts, into a single folder."""
        self.replace(
            name,
            self.read(name),
            self.tables[name].get("keys", ()),
            self.tables[name].get("month_of"),
        )

    def promote(self, candidate: str, name: str) -> None:
        """Point `name` at the `candidate` table's data without copying it."""
        self.tables[name] = copy.deepcopy(self.tables[candidate])

    def commit(self) -> None:
        try:
            files.write_text_atomic(
                self.spark,
                _version_path(self.root, self.number),
                json.dumps(self._state),
            )
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"{self.root} already has a version {self.number}"
            ) from error

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = files.unique_path(name)
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [files.size(self.spark, f"{self.root}/{folder}") for folder in folders]

    def _merge_batches(self, name: str) -> None:
        """Merge pending batches into one, or compact the whole table once they reach 25% of its base data size."""
        table = self.tables[name]
        pending_bytes = sum(self._sizes(table["batches"]))
        if (
            4 * pending_bytes
            >= sum(files.size(self.spark, folder) for folder in self.folders(name))
            - pending_bytes
        ):
            self.compact(name)
        else:
            table["batches"] = [
                self._write(name, self._changes(name).selectExpr("*", "0L AS _version"))
            ]

    def _add(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        failures: Mapping[str, int],
    ) -> None:
        """Add folders to a table. To limit write amplification, compact a folder when newer ones exceed its size."""
        prior_failures = (
            self.failures(name) if name in self.tables else dict.fromkeys(failures, 0)
        )
        table = self.tables.setdefault(
            name, {"schema": schema.jsonValue(), "folders": []}
        )
        table["failures"] = {
            sql: prior_failures[sql] + n_rows
            for sql, n_rows in failures.items()
            if sql in prior_failures
        }
        if len(table["folders"]) >= MAX_FOLDERS:
            sizes = self._sizes(table["folders"])
            start = next(
                (i for i, size in enumerate(sizes) if size < sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            table["folders"][start:] = [
                self._write(name, self._scan(table["folders"][start:], schema))
            ]
        table["folders"] += folders


class Warehouse:
    """A folder of versioned tables that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self._known_number = 0
        self._settled_names: dict[str, dict[str, str]] = {}

    @classmethod
    def open(cls, spark: SparkSession, target: str | None, job: str) -> "Warehouse":
        """Open the warehouse at `target`, defaulting to a new one in the cluster's shared checkpoint directory.

        Also syncs the catalog, in case an earlier job stopped between its commit and its catalog update.
        """
        root = target or files.unique_path(
            f"{get_checkpoint_dir(spark)}/claimladder", f"{job}-"
        )
        logger.info("%s stores its tables in %s", job, root)
        warehouse = cls(spark, root)
        warehouse.repoint_names()
        return warehouse

    def version(self, number: int | None = None) -> Version:
        """Load the version with the given number, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if not number:
            return Version(
                self.spark, self.root, {"number": 0, "tables": {}, "marks": {}}
            )
        return Version(
            self.spark,
            self.root,
            json.loads(files.read_text(self.spark, _version_path(self.root, number))),
        )

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no directory listing is needed."""
        number, stride = self._known_number, 1
        while stride:
            if files.exists(self.spark, _version_path(self.root, number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        self._known_number = number
        return number

    def read(self, name: str) -> DataFrame:
        return self.version().read(name)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Stage changes and commit them atomically if the block exits without an exception."""
        draft = Draft(self.version())
        yield draft
        draft.commit()
        names.sync_catalog(draft, self._settled_names)

    def repoint_names(self) -> None:
        """Point this warehouse's catalog entries, if any, at its latest version."""
        self._settled_names.clear()
        names.sync_catalog(self.version(), self._settled_names)

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table in its own commit, and return the written rows."""
        with self.draft() as draft:
            return draft.replace(name, rows)


def _version_path(root: str, number: int) -> str:
    return f"{root}/_versions/{number:012d}.json"
