"""Read sources as streams, and commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from claimladder.operators.joins import union_by_name
from claimladder.sources import files
from claimladder.sources.readers import (
    CATALOG_PREFIX,
    conform_to_schema,
    find_source_path,
)
from claimladder.sources.schemas import SCHEMAS
from claimladder.sources.warehouse import Draft, Warehouse

# Process a backlog in at least this many micro-batches, so that an interruption loses only part of the work.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000

_CHECKPOINT_DIR = "_streams"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's settings, using the RocksDB state store unless a provider is configured.

    Without watermarks, state grows with the number of keys and must be able to spill to disk.
    """
    session = spark.newSession()
    user_conf = spark.conf.getAll
    for key, value in (
        user_conf if _STATE_STORE_CONF in user_conf else _ROCKSDB_SETTINGS | user_conf
    ).items():
        if key.startswith("spark.sql.streaming.stateStore.") or spark.conf.isModifiable(
            key
        ):
            session.conf.set(key, value)
    if (
        _SHUFFLE_PARTITIONS_CONF not in user_conf
        and spark.sparkContext.master.startswith("local")
    ):
        # State partitions are never coalesced, so Spark's default would open 200 state stores on one machine.
        session.conf.set(
            _SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism
        )
    return session


def read_stream(
    session: SparkSession, location: str, name: str, warehouse: Warehouse
) -> DataFrame:
    """Read a source as a stream with its declared schema.

    Folders are read in place, and new files are picked up as they arrive. A file cannot span micro-batches, so an
    initial backlog with too few files is split once into a warehouse folder and streamed from there.
    """
    if location.startswith(CATALOG_PREFIX):
        table = _create_stream_reader(session, MAX_FILES_PER_BATCH).table(
            f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
        )
        return conform_to_schema(table, SCHEMAS[name], name)
    path = find_source_path(session, location, name)
    backlog_path, original_files = _split_backlog_once(path, name, warehouse)
    streams = [_read_folder_stream(session, backlog_path, name)] if backlog_path else []
    if files.is_folder(session, path):
        streams.append(
            _read_folder_stream(session, path, name, passed_over=original_files)
        )
    return union_by_name(streams)


def _create_stream_reader(
    session: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # With the default maxFileAge, Spark would skip files moved in more than a week after they were written.
    return session.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def _count_files(session: SparkSession, path: str, name: str) -> int:
    return len(session.read.schema(SCHEMAS[name]).parquet(path).inputFiles())


def _read_folder_stream(
    session: SparkSession, folder: str, name: str, passed_over: Sequence[str] = ()
) -> DataFrame:
    """Stream a folder using its file schema, then cast as batch reads do. Files in `passed_over` are excluded."""
    n_files = _count_files(session, folder, name)
    file_schema = session.read.parquet(folder).schema if n_files else SCHEMAS[name]
    df = (
        _create_stream_reader(
            session, min(max(n_files // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
        )
        .schema(file_schema)
        .parquet(folder)
    )
    if passed_over:
        df = df.filter(~F.col("_metadata.file_path").isin(*passed_over))
    return conform_to_schema(df, SCHEMAS[name], name)


def _split_backlog_once(
    path: str, name: str, warehouse: Warehouse
) -> tuple[str | None, list[str]]:
    """Split the backlog on the first run if needed. Return its folder, if any, and the source files it replaces."""
    spark = warehouse.spark
    marks = warehouse.version().marks
    folder_key = f"{name}_backlog"
    files_key = f"{name}_split_files"
    is_first_run = folder_key not in marks and not files.exists(
        spark, f"{warehouse.root}/{_CHECKPOINT_DIR}"
    )
    if is_first_run and 0 < _count_files(spark, path, name) < MIN_BATCHES:
        raw_df = spark.read.parquet(path)
        df = conform_to_schema(raw_df, SCHEMAS[name], name)
        rows_per_file = dict(
            raw_df.select("_metadata.file_path").groupBy("file_path").count().collect()
        )
        with warehouse.draft() as draft:
            marks = draft.marks
            marks.update(
                {
                    folder_key: files.unique_path(f"{draft.root}/{folder_key}"),
                    files_key: list(rows_per_file),
                }
            )
            df.write.option(
                "maxRecordsPerFile", sum(rows_per_file.values()) // MIN_BATCHES + 1
            ).parquet(marks[folder_key])
    return marks.get(folder_key), marks.get(files_key, [])


def deduplicate_stream(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate a stream on `keys` (all columns by default), regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step, so a heavily duplicated row would skew a single task. Each task
    therefore drops exact duplicates within its Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def create_idempotent_writer(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls `process_batch` on each micro-batch and commits the result with the batch ID.

    Spark replays the last batch after an interruption. If it was already committed, it runs only to rebuild state.
    """
    last_batch_key = f"{name}_last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.version().marks.get(last_batch_key, -1):
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.draft() as draft:
            process_batch(draft, batch)
            draft.marks[last_batch_key] = batch_id

    checkpoint = f"{warehouse.root}/{_CHECKPOINT_DIR}/{name}"
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def read_table_or_empty(
    warehouse: Warehouse, name: str, template: DataFrame
) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame with `template`'s schema if it does not exist yet."""
    version = warehouse.version()
    return (
        version.read(name)
        if name in version.tables
        else warehouse.spark.createDataFrame([], template.schema)
    )


def upsert_stream(
    updates: DataFrame, warehouse: Warehouse, name: str, key: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table, and return that table."""
    drain(
        create_idempotent_writer(
            updates,
            warehouse,
            name,
            lambda draft, batch: draft.upsert(name, batch, [key]),
            "update",
        )
    )
    return read_table_or_empty(warehouse, name, updates)
