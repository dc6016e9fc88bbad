"""Drop lines that recur across documents, such as headers, footers and notices. Only built-in functions run."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimladder.llm.documents import (
    row_key,
    unused_column_name,
    text_or_empty,
    refresh_char_count,
    expand_struct,
)
from claimladder.operators.joins import lookup_join
from claimladder.sources.scratch import materialized

MIN_DOCUMENTS = 3
MIN_CHARS = 20


def _ascii_lower(line: Column) -> Column:
    """Only A-Z in lower case. Where every character is one byte, `lower` does the same and is much faster."""
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line that is long enough to count: its `row`, its `position` and a 128-bit hash of its key."""
    lines = docs.select(
        row_key().alias("row"), F.split(text_or_empty(), "\n").alias("lines")
    )
    return (
        lines.select("row", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\n\v\f\r")))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", _ascii_lower(F.col("line")))
        .select(
            "row",
            "position",
            F.xxhash64("line").alias("high"),
            F.xxhash64(F.lit(1), "line").alias("low"),
        )
    )


def find_frequent_lines(
    hashes: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """The hashes that enough different documents hold, each with the largest of their ids as its `keeper`."""
    return (
        hashes.select("high", "low", "row.doc_id")
        .distinct()
        .groupBy("high", "low")
        .agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Rewrite `text` without its frequent lines, and add `n_lines` (before) and `n_dropped`.

    Lines are compared with white space stripped at both ends and A-Z in lower case. One of at least `min_chars`
    code points that `min_documents` or more documents hold stays only in the one with the largest id, there as
    often as it occurs. No document is removed, even if nothing is left of it. `n_chars` is brought up to date.

    A null or empty text is one empty line and stays as it is; texts of any length are read whole. Rows that share
    an id count as one document and each is rewritten; null ids are one document, below all others. An empty
    table gives an empty result. Other columns pass through, null or not, unless a result column has their name.
    """
    edit = unused_column_name(docs, "edit")
    edited = _with_edits(docs, edit, min_documents, min_chars)
    return refresh_char_count(expand_struct(edited, F.col(edit)).drop(edit))


def without_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The rewritten rows of `drop_repeated_lines`, with no column added."""
    edit = unused_column_name(docs, "edit")
    edited = _with_edits(docs, edit, min_documents, min_chars)
    return refresh_char_count(edited.withColumn("text", F.col(edit)["text"]).drop(edit))


def _with_edits(
    docs: DataFrame, edit: str, min_documents: int, min_chars: int
) -> DataFrame:
    hashes = materialized(hash_lines(docs, min_chars))
    row, dropped, lines = (
        unused_column_name(docs, stem) for stem in ("row", "dropped", "lines")
    )
    drops = (
        lookup_join(
            hashes,
            find_frequent_lines(hashes, min_documents),
            ["high", "low"],
            ["row", "position"],
            "inner",
        )
        .filter(~F.col("row.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("row").alias(row))
        .agg(F.collect_set("position").alias(dropped))
    )
    return (
        docs.withColumn(row, row_key())
        .join(drops, row, "left")
        .withColumns(
            {
                dropped: F.coalesce(dropped, F.array()),
                lines: F.split(text_or_empty(), "\n"),
            }
        )
        .withColumn(edit, _reassemble_text(F.col(lines), F.col(dropped)))
        .drop(row, dropped, lines)
    )


def _reassemble_text(lines: Column, dropped: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    shortened = F.array_join(F.transform(kept, lambda position: lines[position]), "\n")
    return F.struct(
        F.when(F.size(dropped) > 0, shortened).otherwise(F.col("text")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
    )
