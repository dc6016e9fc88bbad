"""Run NumPy code inside Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimladder.llm.documents import text_or_empty
from claimladder.sources import files
from claimladder.sources.scratch import scratch_folder

SLICE_BYTES = 4 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_session(spark: SparkSession) -> None:
    """Ship this package to executors, where it may not be installed, and cap Arrow batches below `SLICE_BYTES`.

    Larger batches only increase off-heap memory use on executors. A user-configured batch size is preserved.
    """
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES * 15 // 16)
    package = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = files.qualify_path(
        spark, files.unique_path(scratch_folder(spark), f"{package.name}-") + ".zip"
    )
    files.write_bytes_atomic(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a batch into evenly sized slices of up to about `slice_bytes` bytes. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    total_bytes = ends[-1] if len(ends) else 0
    split_points = np.searchsorted(
        ends, np.linspace(0, total_bytes, total_bytes // slice_bytes + 2)[1:-1]
    )
    return (
        slice(*bounds)
        for bounds in pairwise(np.unique(np.r_[0, split_points, len(texts)]))
    )


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn`, which returns one result per text, as an Arrow UDF. Null texts are passed as empty strings."""
    prepare_session(spark)

    @F.arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[rows]) for rows in slice_by_bytes(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it a second time inside a filter.
    return apply.asNondeterministic()(text_or_empty())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row i is `values[bounds[i]:bounds[i + 1]]`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose row i contains the bytes of `values[bounds[i]:bounds[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes of string or binary values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return pa.py_buffer(b""), np.zeros(1, np.int64)
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (data or pa.py_buffer(b""))[bounds[0] : bounds[-1]], bounds - bounds[0]
