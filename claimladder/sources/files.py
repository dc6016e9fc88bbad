"""Small-file operations for any Hadoop-compatible file system: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_path(parent: str, prefix: str = "") -> str:
    return f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder that is deleted when the application exits."""
    folder = unique_path(parent)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def quote_sql_string(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_parquet_relation_sql(path: str, subfolders: Sequence[str] = ()) -> str:
    """Build the SQL reference to the Parquet table at a path, optionally limited to the given subfolders."""
    pattern = literal(path) + (
        "/{" + ",".join(map(literal, subfolders)) + "}" if subfolders else ""
    )
    return "parquet.`" + pattern.replace("`", "``") + "`"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly in a folder, keyed by file name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    }


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. An existing file is never overwritten."""
    fs, target_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, unique_path(target_path.getParent().toString(), "_pending-")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)
