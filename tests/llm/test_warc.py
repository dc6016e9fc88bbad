"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import shutil
import tracemalloc
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimladder.llm.warc import index_captures, read_warc, write_warc
from claimladder.llm.warc_format import encode_record, read_records
from tests.llm.corpora import (
    to_multiset,
    create_df,
    build_edge_case_documents,
    with_conflicting_columns,
)

PAGE_COLUMNS = ("page_id", "url", "html")


def resource(payload: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, payload, 1)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_records_are_framed_by_length_regardless_of_payload():
    random_bytes = random.Random(1).randbytes(100_000)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        resource(b"inner"),
        random_bytes,
        bytes(5_000_000),
        b"last",
    ]
    members = list(map(resource, payloads))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.length, record.error) for record in records] == [
        (payload, len(member), None) for payload, member in zip(payloads, members)
    ]


def test_reads_record_from_third_party_writer():
    digest = hashlib.sha256(b"body").hexdigest().encode()
    record = (
        b"WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha256:%s\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
        % digest
    )
    members = gzip.compress(record) + gzip.compress(record.replace(b"body", b"BODY"))
    valid, tampered = read_records(io.BytesIO(members))
    assert (valid.payload, valid.headers["content-type"]) == (
        b"body",
        "application/http; msgtype=response",
    )
    assert (tampered.payload, tampered.error) == (None, "payload digest does not match")


@pytest.mark.parametrize(
    "damaged, error",
    [
        (
            replace_in_gzip_member(resource(b"payload"), b"payload", b"PAYLOAD"),
            "block digest",
        ),
        (
            replace_in_gzip_member(resource(b"payload"), b"Length: 7", b"Length: 6"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(resource(b"payload"), b"Length: 7", b"Length: x"),
            "Content-Length",
        ),
        (resource(b"payload")[:-8] + bytes(8), "damaged gzip member"),
        (resource(b"payload")[:40], "damaged gzip member"),
        (b"stray bytes", "damaged gzip member"),
        (gzip.compress(b"plain text"), "not a WARC record"),
    ],
    ids=["digest", "short", "no length", "checksum", "cut", "stray", "no record"],
)
def test_reports_corrupt_records_and_continues_reading(damaged, error):
    archive = resource(b"before") + damaged + resource(b"after") + damaged
    records = list(read_records([archive]))
    assert records == list(read_records(bytes([byte]) for byte in archive))
    assert [record.payload for record in records] == [b"before", None, b"after", None]
    assert error in records[1].error and error in records[3].error
    assert sum(record.length for record in records) == len(archive)


def test_large_duplicate_payloads_become_revisits_of_last_page(large_spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (
            n,
            f"http://example.com/{n}",
            [large_html, small_html, f"{large_html}{n}"][n % 3],
        )
        for n in range(600)
    ]
    archive_dir = str(tmp_path / "archive")
    manifest = write_warc(
        create_df(large_spark, pages, PAGE_COLUMNS),
        archive_dir,
        datetime(2020, 1, 2, tzinfo=UTC),
    )
    assert sum(row.n_records for row in manifest.collect()) == 600
    rows = (
        index_captures(read_warc(large_spark, archive_dir)).orderBy("page_id").collect()
    )
    assert [tuple(row)[:5] for row in rows] == [
        (n, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        + (("revisit", 597) if html == large_html and n != 597 else ("response", None))
        for n, _, html in pages
    ]
    with open(rows[0].file.removeprefix("file:"), "rb") as archive:
        archive.seek(rows[0].offset)
        record = gzip.decompress(archive.read(rows[0].length))
    assert (
        b"WARC-Date: 2020-01-02T00:00:00Z" in record
        and large_html.encode() not in record
    )
    orphans = index_captures(
        read_warc(large_spark, archive_dir).filter("record_type = 'revisit'")
    ).collect()
    assert to_multiset(orphans, "error") == {
        ("revisit without a matching response",): 199
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [
        (n, "http://example.com/a b\r\nX: é" if n else None, html)
        for n, html in build_edge_case_documents()
    ]
    archive_dir = str(tmp_path / "odd [1] 100%")
    write_warc(
        with_conflicting_columns(create_df(spark, pages, PAGE_COLUMNS)), archive_dir
    )
    expected = Counter(
        (
            "http://example.com/a%20b%0D%0AX:%20é" if url else "about:blank",
            (html or "").encode(),
            None,
        )
        for _, url, html in pages
    )
    assert (
        to_multiset(read_warc(spark, archive_dir).collect(), "url", "payload", "error")
        == expected
    )


def test_computes_size_and_digest_of_large_record_in_bounded_memory():
    payload = bytes(257 << 20)
    archive = encode_record({"WARC-Page-ID": 7}, payload, 1) + resource(b"next")
    tracemalloc.start()
    large, small = read_records([archive], keeps_payloads=False)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert large[3:] == (None, None, len(payload), hashlib.sha1(payload).hexdigest())
    assert (large.headers["warc-page-id"], small.payload_bytes) == (
        "7",
        4,
    ) and peak_bytes < 16 << 20


def test_large_file_round_trips_through_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./store", tmp_path.as_uri()
    )
    archive_dir = "viewfs://archives/store/archive"
    html = base64.b64encode(random.Random(1).randbytes(33 << 20)).decode()
    pq.write_table(
        pa.table({"page_id": [1, 2], "url": ["a", "b"], "html": ["small", html]}),
        tmp_path / "pages",
    )
    (manifest_row,) = write_warc(
        spark.read.parquet(str(tmp_path / "pages")), archive_dir, level=1
    ).collect()
    rows = index_captures(read_warc(spark, archive_dir, keeps_payloads=False)).collect()
    expected = [
        (n, len(text), hashlib.sha1(text.encode()).hexdigest(), None)
        for n, text in [(1, "small"), (2, html)]
    ]
    assert to_multiset(
        rows, "page_id", "payload_bytes", "payload_digest", "error"
    ) == Counter(expected)
    content = (tmp_path / "archive" / manifest_row.file).read_bytes()
    assert (
        len(content) > 32 << 20
        and gzip.decompress(content).count(b"WARC/1.1\r\n")
        == manifest_row.n_records
        == 3
    )


def test_reports_missing_and_truncated_files_listed_in_manifest(spark, tmp_path):
    pages = spark.range(0, 30, numPartitions=3).selectExpr(
        "id AS page_id", "'' AS url", "string(id) AS html"
    )
    intact, truncated, missing = sorted(
        row.file for row in write_warc(pages, str(tmp_path / "archive")).collect()
    )
    shutil.copytree(
        tmp_path / "archive",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(missing, "*.crc"),
    )
    content = (tmp_path / "copy" / truncated).read_bytes()
    (tmp_path / "copy" / truncated).write_bytes(
        content[: list(read_records([content]))[-1].offset]
    )
    rows = index_captures(read_warc(spark, str(tmp_path / "copy"))).collect()
    assert Counter((row.file.rpartition("/")[2], row.error) for row in rows) == {
        (intact, None): 10,
        (truncated, None): 9,
        (truncated, "the manifest lists 10 records, but 9 were read"): 1,
        (missing, "listed in the manifest, but missing or empty"): 1,
    }


def test_duplicate_payloads_with_tied_and_null_page_ids(spark, tmp_path):
    pages = [(page_id, None, "x" * 1000) for page_id in (None, 1, 1, 2, 2)] + [
        (None, None, "y" * 1000)
    ] * 2
    write_warc(create_df(spark, pages, PAGE_COLUMNS), str(tmp_path / "archive"))
    rows = index_captures(read_warc(spark, str(tmp_path / "archive"))).collect()
    assert to_multiset(rows, "page_id", "refers_to") == {
        (None, 2): 1,
        (1, 2): 2,
        (2, None): 2,
        (None, None): 2,
    }


def test_handles_empty_input_and_rejects_existing_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert write_warc(create_df(spark, [], PAGE_COLUMNS), archive_dir).collect() == []
    assert index_captures(read_warc(spark, archive_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, [], PAGE_COLUMNS), archive_dir)
