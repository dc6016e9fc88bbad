"""Tokenize a benchmark into words once and store it in shards (`Portion`) that any task can read one at a time.

Executors write the shards to shared storage. The driver collects only the total size and the file names, so benchmark
size is not limited by driver memory.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.llm.documents import text_or_empty
from claimladder.llm.tasks import list_array, prepare_session
from claimladder.llm.words import NumberedWords, Words
from claimladder.sources.scratch import materialized

PORTION_BYTES = 8 << 20

_PORTION_SCHEMA = "item_ids array<string>, vocabulary array<binary>, numbers array<int>, bounds array<long>"


class Portion(NamedTuple):
    item_ids: pa.StringArray
    words: NumberedWords

    def take(self, items: np.ndarray) -> "Portion":
        return Portion(self.item_ids.take(items), self.words.take(items))


def _to_single_row(items: pa.Table) -> pa.Table:
    words = Words.normalised(items["text"]).numbered()
    columns = {
        "item_ids": items["item_id"].combine_chunks(),
        "vocabulary": words.vocabulary,
        "numbers": words.numbers,
        "bounds": words.bounds,
    }
    return pa.table(
        {
            name: list_array(np.array([0, len(values)]), values)
            for name, values in columns.items()
        }
    )


class StoredBenchmark:
    """Distinct benchmark items with non-empty text, in shards of about `portion_bytes` for tasks to iterate over.

    Items are never split across shards, and null ids become empty strings. Tasks read directly from a mounted shared
    directory; for any other storage, Spark downloads each file once per machine.
    """

    def __init__(self, benchmark: DataFrame, portion_bytes: int = PORTION_BYTES):
        spark = benchmark.sparkSession
        prepare_session(spark)
        item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
        items = (
            benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
            .filter("text <> ''")
            .distinct()
        )
        (total_bytes,) = items.agg(
            F.sum(F.octet_length("item_id").cast("long") + F.octet_length("text"))
        ).first()
        n_shards = math.ceil((total_bytes or 1) / portion_bytes)
        sharded_items = items.withColumn(
            "portion",
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)).cast("int"),
        )
        shards = (
            sharded_items.repartitionById(n_shards, "portion")
            .groupBy("portion")
            .applyInArrow(_to_single_row, _PORTION_SCHEMA)
        )
        self._files = [
            urlsplit(uri) for uri in sorted(materialized(shards).inputFiles())
        ]
        for file in self._files:
            if file.scheme != "file":
                spark.sparkContext.addFile(file.geturl())

    def __iter__(self) -> Iterator[Portion]:
        for file in self._files:
            path = (
                unquote(file.path)
                if file.scheme == "file"
                else SparkFiles.get(file.path.rpartition("/")[2])
            )
            with pq.ParquetFile(path) as parquet_file:
                for row in parquet_file.iter_batches(batch_size=1, use_threads=False):
                    item_ids, vocabulary, word_ids, bounds = (
                        column.flatten() for column in row.columns
                    )
                    yield Portion(
                        item_ids,
                        NumberedWords(
                            vocabulary, word_ids.to_numpy(), bounds.to_numpy()
                        ),
                    )
