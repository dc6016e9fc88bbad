"""Reassemble CSV records whose quoted fields contain line breaks, while keeping files splittable across tasks.

A line with an odd number of quotes opens or closes a multiline record, and a task that starts mid-file cannot tell
which. A first pass therefore counts those lines in each split, and a prefix sum over the splits gives every task the
count before its first line. A line is inside a quoted field while the running count is odd. Only lines that belong to
multiline records are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.session import set_conf_if_unset
from claimladder.sources.scratch import checkpointed

# A quote left open for more bytes than this is treated as unclosed, since the quoted text would not fit in a row.
MAX_QUOTED_BYTES = 1 << 30

_SPLIT_COLUMNS = ("file_path", "split_start", "split_length")


class UnclosedQuoteError(ValueError):
    """A multiline CSV file is rejected because an unclosed quote makes all later record boundaries ambiguous."""


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble text lines with split metadata into complete records, returning `file_path` and `line_text`."""
    spark = lines.sparkSession
    # Pin the split boundaries: by default they depend on the core count, which can change between the two passes.
    set_conf_if_unset(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    quote_parity = F.expr(
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2"""
    )
    flagged_df = lines.withColumns(
        {"split": F.xxhash64(*_SPLIT_COLUMNS), "is_odd": quote_parity}
    )
    prior_odd_count = F.sum("n_odd").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("n_odd")
    splits_df = (
        flagged_df.groupBy(*_SPLIT_COLUMNS, "split")
        .agg(F.sum("is_odd").alias("n_odd"))
        .withColumn("odd_before", prior_odd_count)
    )
    splits_df = checkpointed(splits_df)
    if not _has_line_breaks(splits_df):
        return lines.select("file_path", "line_text")
    count_offset = F.coalesce(
        "odd_before",
        F.raise_error(F.concat("file_path", F.lit(" changed while it was read."))),
    )
    counted_df = flagged_df.join(
        F.broadcast(splits_df.select("split", "odd_before")), "split", "left"
    ).withColumns(
        {
            "odd_so_far": count_offset + _running_count("split", "is_odd"),
            "place": F.monotonically_increasing_id(),
        }
    )
    is_single_line = F.expr("is_odd = 0 AND odd_so_far % 2 = 0")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "place", "line_text"))
    )
    multiline_df = (
        counted_df.filter(~is_single_line)
        .groupBy("file_path", F.expr("(odd_so_far + 1) DIV 2 AS record"))
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )
    return (
        counted_df.filter(is_single_line)
        .select("file_path", "line_text")
        .union(multiline_df.drop("record"))
    )


def _has_line_breaks(splits_df: DataFrame) -> bool:
    """Return whether any record spans multiple lines.

    Raises `UnclosedQuoteError` if a file ends inside quotes or a quote stays open beyond `MAX_QUOTED_BYTES`.
    """
    unclosed_df = (
        splits_df.groupBy("file_path")
        .agg(F.sum("n_odd").alias("n"))
        .filter("n % 2 = 1")
    )
    quoted_spans = splits_df.filter("n_odd = 0 AND odd_before % 2 = 1").groupBy(
        "file_path", "odd_before"
    )
    oversized_df = quoted_spans.agg(F.sum("split_length").alias("n")).filter(
        F.col("n") > MAX_QUOTED_BYTES
    )
    invalid_path_subquery = (
        unclosed_df.union(oversized_df.drop("odd_before"))
        .agg(F.min("file_path"))
        .scalar()
    )
    n_odd_lines, invalid_path = (
        splits_df.agg(F.sum("n_odd").alias("n_odd"))
        .select("n_odd", invalid_path_subquery)
        .first()
    )
    if invalid_path:
        raise UnclosedQuoteError(
            f"{invalid_path} opens a quote that it does not close."
        )
    return bool(n_odd_lines)


def _running_count(split: str, flag_col: str) -> Column:
    """Return a running count of flagged rows per split, in scan order. A window function would shuffle every line."""

    @F.arrow_udf("long")
    def count_flags(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last_split_id, last_count = None, 0
        for batch in batches:
            split_ids, flags = (column.to_numpy() for column in batch)
            cumulative_sum = np.cumsum(flags, dtype=np.int64)
            is_split_start = np.r_[
                split_ids[0] != last_split_id, split_ids[1:] != split_ids[:-1]
            ]
            counts = cumulative_sum - np.maximum.accumulate(
                np.where(is_split_start, cumulative_sum - flags, -last_count)
            )
            last_split_id = split_ids[-1]
            last_count = counts[-1]
            yield pa.array(counts)

    # Mark the UDF nondeterministic so that the optimizer cannot filter out lines before they are counted.
    return count_flags.asNondeterministic()(split, flag_col)
