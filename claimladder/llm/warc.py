"""Write web pages to WARC files and read WARC files into a DataFrame.

Each task streams whole files, so parallelism is determined by the number of files. Files and records can be of any
size and can be stored on any file system that Spark supports.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam, Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimladder.llm import byte_streams
from claimladder.llm.tasks import prepare_session
from claimladder.llm.warc_format import (
    Record,
    encode_record,
    format_digest,
    parse_digest,
    read_records,
)
from claimladder.operators.joins import lookup_join
from claimladder.session import run_concurrently
from claimladder.sources import files
from claimladder.sources.scratch import materialized

MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 3

_SUFFIX, _MANIFEST = ".warc.gz", "_manifest/files"
_MANIFEST_SCHEMA = pa.schema({"file": pa.string(), "n_records": pa.int64()})
_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f\s]")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


class _CountPerTask(AccumulatorParam):
    """Per-task counts. A retried task overwrites its previous count, which avoids double counting."""

    def zero(self, value: dict[int, int]) -> dict[int, int]:
        return {}

    def addInPlace(
        self, value1: dict[int, int], value2: dict[int, int]
    ) -> dict[int, int]:
        value1.update(value2)
        return value1


def _encode_page(page: dict[str, Any], date: str, level: int) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": format_digest(hashlib.sha1(page["payload"]).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers,
        _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
        level,
    )


def _encode_file_chunks(
    date: str, level: int, counts: Accumulator, batches: Iterator[pa.RecordBatch]
) -> Iterator[bytes]:
    """Encode a partition's pages as the chunks of one WARC file.

    The stream must end in a zero byte, as every gzip member under 16 MB does. If a larger final member does not, a
    short metadata record is appended.
    """
    n_records = 0
    members = b"\0"
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        n_records += len(batch)
        yield (
            members := b"".join(
                _encode_page(page, date, level) for page in batch.to_pylist()
            )
        )
    if not members.endswith(b"\0"):
        n_records += 1
        record_id = f"<urn:sha1:{hashlib.sha1(members).hexdigest()}:{partition_id}>"
        headers = {
            "WARC-Type": "metadata",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        yield encode_record(
            headers | {"Content-Type": "text/plain"}, b"End of file.", level
        )
    counts.add({partition_id: n_records})


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new folder and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response and the others as revisits that refer to it. The page id is stored in the `WARC-Page-ID` header and `date`
    (default: now) in `WARC-Date`. The manifest of files and their `n_records` is written under `_manifest` before any
    file is renamed to its final name, so readers of an incomplete archive get either no rows or missing-file errors.

    A null html becomes an empty payload, a null url becomes `about:blank`, and whitespace in a url is percent-encoded.
    Pages are never truncated. Null ids sort first and get no header. Duplicate rows each get a record with the same
    record id, and rows that tie for the largest id are all responses. Empty input produces an archive with no files.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    record_hash = F.md5(F.concat_ws(":", "page_id", "content"))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    hashed_pages = (
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
        )
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("record_id", record_id)
    )
    originals = materialized(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("page_id"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .select("content", record_id.alias("original"))
    )
    records = lookup_join(hashed_pages, originals, ["content"], ["page_id"]).select(
        "page_id",
        "url",
        "payload",
        "record_id",
        F.nullif("original", "record_id").alias("refers_to"),
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts = spark.sparkContext.accumulator({}, _CountPerTask())
    paths = byte_streams.write(
        records, partial(_encode_file_chunks, timestamp, level, counts), folder
    )
    file_names = {
        task: f"part-{task:06d}{_SUFFIX}"
        for task, n_records in counts.value.items()
        if n_records
    }
    manifest = pa.table(
        [list(file_names.values()), [counts.value[task] for task in file_names]],
        _MANIFEST_SCHEMA,
    )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(f"{folder}/{_MANIFEST}")
    run_concurrently(
        spark,
        [
            partial(files.rename, spark, paths[task], f"{folder}/{name}")
            for task, name in file_names.items()
        ],
    )
    return _read_manifest(spark, folder)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        files.literal(f"{folder}/{_MANIFEST}")
    )


def _payload_digest(record: Record) -> str | None:
    if record.error or record.headers.get("warc-type") != "revisit":
        return record.payload_digest
    try:
        algorithm, digest = parse_digest(record.headers.get("warc-payload-digest", ""))
    except ValueError:
        return None
    return digest.hex() if algorithm == "sha1" else None


def _read_files(
    listed: Broadcast, keeps_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, chunks in byte_streams.group_chunks_by_file(batches):
        n_read = 0
        for n_read, record in enumerate(read_records(chunks, keeps_payloads), 1):
            rows.append(
                {
                    "file": path,
                    **record._asdict(),
                    "payload_digest": _payload_digest(record),
                }
            )
            buffered_bytes += 1024 + len(record.payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if (n_expected := listed.value.get(path.rpartition("/")[2], n_read)) != n_read:
            rows.append(
                {
                    "file": path,
                    "error": f"the manifest lists {n_expected} records, but {n_read} were read",
                }
            )
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, folder: str, keeps_payloads: bool = True
) -> DataFrame:
    """Read the `*.warc.gz` files under a folder as one row per record, verifying the declared digests.

    `file`, `offset` and `length` locate the gzip member. `headers` contains all WARC headers with lowercase names;
    `record_type`, `record_id` and `url` are extracted from it. `payload` is the block without any HTTP headers,
    `payload_bytes` is its size and `payload_digest` is its hex SHA-1. A revisit has the digest of the payload it
    refers to. If `keeps_payloads` is false, `payload` is null and records are never fully buffered in memory.

    Corrupt data neither fails the job nor is silently dropped: a member that is truncated, corrupt, incorrectly framed
    or fails a digest check produces a row with an `error` and no payload. If the folder has a manifest, so does each
    listed file that is missing or has a different record count. The result is empty if there are no files.
    """
    prepare_session(spark)
    has_manifest = files.exists(spark, f"{folder}/{_MANIFEST}")
    manifest = spark.sparkContext.broadcast(
        dict(_read_manifest(spark, folder).collect()) if has_manifest else {}
    )
    records = byte_streams.read(spark, folder, _SUFFIX).mapInArrow(
        partial(_read_files, manifest, keeps_payloads),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    file_sizes = files.get_file_sizes(spark, folder) if has_manifest else {}
    if missing := [name for name in manifest.value if not file_sizes.get(name)]:
        rows = [
            {
                "file": f"{folder}/{name}",
                "error": "listed in the manifest, but missing or empty",
            }
            for name in missing
        ]
        records = records.union(
            spark.createDataFrame(pa.Table.from_pylist(rows, _RECORD_SCHEMA))
        )
    header_columns = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return records.withColumns(
        {column: F.col("headers")[header] for column, header in header_columns.items()}
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index the page locations in `read_warc` output, resolving each revisit to the response with its payload.

    `payload_bytes` and `payload_digest` describe the full payload, and `refers_to` is the page id of a revisit's
    response. Corrupt records are kept with their `error`; a revisit also gets an error if its response is missing or
    has a different digest. Other record types are filtered out. A missing page id is null, duplicate records are
    preserved, and empty input produces an empty result.
    """
    captures = materialized(
        records.where(
            "error IS NOT NULL OR record_type IN ('response', 'revisit')"
        ).select(
            F.col("headers")["warc-page-id"].try_cast("long").alias("page_id"),
            F.when(
                F.col("record_type") == "revisit", F.col("headers")["warc-refers-to"]
            ).alias("target"),
            *("payload_bytes", "payload_digest", "record_type", "record_id", "url"),
            *("file", "offset", "length", "error"),
        )
    )
    responses = (
        captures.where("record_type = 'response' AND error IS NULL")
        .groupBy(F.col("record_id").alias("target"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    unmatched_error = F.when(
        is_revisit & F.col("full_bytes").isNull(), "revisit without a matching response"
    )
    return lookup_join(
        captures, responses, ["target", "payload_digest"], ["file", "offset"]
    ).select(
        "page_id",
        F.when(is_revisit, F.col("full_bytes"))
        .otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        *(
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
            "file",
            "offset",
            "length",
        ),
        F.coalesce("error", unmatched_error).alias("error"),
    )
