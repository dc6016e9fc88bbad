"""Stream binary files of any size in Python tasks, on any storage that Spark supports.

Spark's binary source loads a whole file into memory, and there is no binary sink. The text source and sink do stream,
and never interpret the bytes between separators. A stream is therefore split at some of its separator bytes, passed
through Spark as rows, and reassembled by restoring the separators.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from claimladder.llm.tasks import concat_bytes
from claimladder.sources import files

Batches = Iterator[pa.RecordBatch]

# Hadoop would decompress a file based on its extension. This codec overrides that and also prevents file splitting.
# Its option name differs between Hadoop's plain and shaded builds.
_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def write(
    df: DataFrame, serialize: Callable[[Batches], Iterable[bytes]], folder: str
) -> dict[int, str]:
    """Serialize each partition to a file and return the paths by partition id.

    The output of `serialize` must end in a zero byte. Spark commits the files, so a retried task leaves only one.
    """

    def split_stream(batches: Batches) -> Batches:
        remainder = b""
        for chunk in serialize(batches):
            piece, separator, remainder = (remainder + chunk).rpartition(b"\0")
            if separator:
                yield pa.record_batch({"piece": [piece]})
        if remainder:
            raise ValueError("A stream must end in a zero byte.")

    pieces = df.mapInArrow(split_stream, "piece binary").selectExpr("string(piece)")
    pieces.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep="\0"
    )
    matches = filter(
        None,
        (
            re.match(r"part-(\d+)-.*", name)
            for name in files.get_file_sizes(df.sparkSession, folder)
        ),
    )
    return {int(match[1]): f"{folder}/{match[0]}" for match in matches}


def read(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read the files under `folder` that end in `suffix`, as input for `group_chunks_by_file`.

    Each file is read by a single task, without decompression.
    """
    extension = suffix[suffix.rindex(".") :]
    codec_options = {
        "io.compression.codecs": _CODEC,
        getattr(spark._jvm, _CODEC).OPT_EXTENSION: extension,
    }
    reader = spark.read.options(
        **codec_options, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    lines = reader.text(files.literal(folder), lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) AS piece"
    )


def group_chunks_by_file(batches: Batches) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the path and byte chunks of each file in a partition of the DataFrame returned by `read`."""
    for (path, size), chunks in groupby(
        _iter_chunks(batches), key=lambda chunk: chunk[:2]
    ):
        yield unquote(path), _truncate_chunks((data for *_, data in chunks), size)


def _iter_chunks(batches: Batches) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch["file_path"]).run_ends.to_pylist():
            data, bounds = concat_bytes(batch["piece"][start:end])
            restored = np.insert(np.frombuffer(data, np.uint8), bounds[1:], ord("\n"))
            yield batch["file_path"][start].as_py(), batch["file_size"][
                start
            ].as_py(), restored.tobytes()
            start = end


def _truncate_chunks(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Truncate the stream to the file size, which is the only way to tell whether the file ended in a separator."""
    for chunk in chunks:
        yield chunk[:size]
        size -= len(chunk)
