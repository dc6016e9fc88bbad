"""Audit filter overlap: what each filter removes in every ordering, and how many labelled documents are lost.

Each filter is evaluated on the full table, not on the output of earlier filters, so a document's outcome in any
ordering follows from the set of filters it fails. The corpus is aggregated by that set, down to a few rows per `part`,
before any ordering is evaluated.
"""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.llm.documents import text_or_empty
from claimladder.operators.joins import lookup_join, bloom_prefilter
from claimladder.sources.scratch import materialized, hash_row_position

DUPLICATE_FILTER = "E"
MAX_FILTERS = 7

# Bytes of text that one task compares per duplicate group, and bytes that count as one row when salting joins.
BYTES_PER_SALT = 8 << 20
_ROW_BYTES = 128


def text_filters() -> dict[str, Column]:
    """Return the default failure conditions: A (too short), B (repetitive), C (too much uppercase), D (has symbols)."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words = F.size(words).cast("long")
    return {
        "A": n_words < 200,
        "B": F.size(F.array_distinct(words)).cast("long") * 100 < n_words * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100
        > F.length(text).cast("long") * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def audit_filters(
    docs: DataFrame,
    labels: DataFrame | None = None,
    filters: Mapping[str, Column] | None = None,
    part: str = "lang",
) -> DataFrame:
    """Return filter metrics with one row per `part`, `filter_order` and `step`, including rows with zero counts.

    `filters` maps single letters to failure conditions and defaults to `text_filters`; a null condition passes. The
    duplicate filter E is always added, and fails a document whose text also appears under a smaller `doc_id` in any
    part. The metrics count documents `kept` after the step, `removed` by it, `redundant` (failing it but already
    removed) and `unique_fails` (failing only this filter). `good_lost` and `toxic_lost` count removed documents with
    `quality` or `toxic`, respectively, equal to 1 in any row of `labels`. `shapley` sums the filter's `removed` over
    all orderings, which equals its Shapley value times the number of orderings.

    A null text or part is treated as an empty string, and texts are never truncated. Every row counts as a document.
    Rows with the same ID are not duplicates of each other. A null ID is neither smaller nor larger than any other,
    and has no label. Other columns are ignored, and an empty input gives an empty result.
    """
    filters = text_filters() if filters is None else filters
    filter_ids = "".join([*filters, DUPLICATE_FILTER])
    if not len(set(filter_ids)) == len(filter_ids) == len(filters) + 1 <= MAX_FILTERS:
        raise ValueError(
            f"Name up to {MAX_FILTERS - 1} filters, each by one letter other than {DUPLICATE_FILTER}."
        )
    return _evaluate_filter_orders(
        count_failure_combinations(docs, labels, filters, part), filter_ids
    )


def count_failure_combinations(
    docs: DataFrame,
    labels: DataFrame | None,
    filters: Mapping[str, Column],
    part: str = "lang",
) -> DataFrame:
    """Count `n_docs`, `n_good` and `n_toxic` per `part` and `failed` bitmask (bit k is filter k; the last bit is E)."""
    key_cols = [
        F.col("doc_id"),
        text_hash().alias("hash"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
    ]
    failure_bits = (
        F.coalesce(fails, F.lit(False)).cast("int") * (1 << i)
        for i, fails in enumerate(filters.values())
    )
    size = F.octet_length(text_or_empty()).cast("long") + _ROW_BYTES
    evaluated = materialized(
        docs.select(
            *key_cols, size.alias("size"), sum(failure_bits, F.lit(0)).alias("failed")
        )
    )
    duplicates = _find_exact_duplicates(
        docs.select(*key_cols, text_or_empty().alias("text")), evaluated
    )
    failures = evaluated.selectExpr(
        "doc_id", "hash", "part", "failed", "1L AS n_docs"
    ).union(
        duplicates.selectExpr(
            "doc_id", "hash", "part", f"{1 << len(filters)} AS failed", "0L AS n_docs"
        )
    )
    outcomes = failures.groupBy("doc_id", "hash", "part").agg(
        F.bit_or("failed").alias("failed"), F.sum("n_docs").alias("n_docs")
    )
    if labels is None:
        labelled = outcomes.selectExpr("*", "false AS is_good", "false AS is_toxic")
    else:
        doc_labels = labels.groupBy("doc_id").agg(
            F.expr("any(int(quality) = 1) AS is_good"),
            F.expr("any(int(toxic) = 1) AS is_toxic"),
        )
        labelled = lookup_join(
            materialized(outcomes), doc_labels, ["doc_id"], ["hash", "part"]
        )
    return labelled.groupBy("part", "failed").agg(
        F.sum("n_docs").alias("n_docs"),
        F.expr("sum(IF(is_good, n_docs, 0)) AS n_good"),
        F.expr("sum(IF(is_toxic, n_docs, 0)) AS n_toxic"),
    )


def _find_exact_duplicates(texts: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Return the rows that have the same hash and text as a row with a smaller ID.

    Only texts whose hash appears under multiple IDs are shuffled. Comparing against each text's minimum ID is
    sufficient, so a duplicate group is joined to one row instead of self-joined, and is salted by its size in bytes.
    """
    groups = evaluated.groupBy("hash").agg(
        F.sum("size").alias("size"), F.expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    groups = materialized(
        groups.filter("is_shared").selectExpr(
            "hash", "size", f"size DIV {_ROW_BYTES} AS weight"
        )
    )
    candidates = lookup_join(
        bloom_prefilter(texts, groups, "hash"),
        groups,
        ["hash"],
        ["doc_id"],
        "inner",
        counted_in="weight",
    )
    candidates = materialized(
        candidates.withColumn("n_salts", F.ceil(F.col("size") / BYTES_PER_SALT))
    )
    salted = candidates.withColumn(
        "salt", F.pmod(hash_row_position(), "n_salts")
    ).alias("later")
    canonical = candidates.groupBy("hash", "text", "n_salts").agg(
        F.min("doc_id").alias("doc_id")
    )
    replicated = canonical.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    ).alias("earlier")
    join_conditions = [
        F.col(f"earlier.{name}") == F.col(f"later.{name}")
        for name in ("hash", "salt", "text")
    ]
    duplicates = salted.join(
        replicated,
        [*join_conditions, F.expr("earlier.doc_id < later.doc_id")],
        "left_semi",
    )
    return materialized(duplicates.select("doc_id", "hash", "part"))


def _evaluate_filter_orders(failure_counts: DataFrame, filter_ids: str) -> DataFrame:
    filter_orders = ",".join(map("".join, permutations(filter_ids)))
    bits_sql = f"transform(split(filter_order, ''), letter -> shiftleft(1, instr('{filter_ids}', letter) - 1))"
    steps = (
        failure_counts.withColumn(
            "filter_order", F.explode(F.split(F.lit(filter_orders), ","))
        )
        .selectExpr("*", f"{bits_sql} AS bits")
        .selectExpr("*", "posexplode(bits) AS (n_earlier, bit)")
        .selectExpr(
            "*",
            "n_earlier + 1 AS step",
            "failed & bit != 0 AS fails",
            "exists(slice(bits, 1, n_earlier), earlier -> failed & earlier != 0) AS is_gone",
        )
    )
    metrics = {
        "kept": ("NOT fails AND NOT is_gone", "n_docs"),
        "removed": ("fails AND NOT is_gone", "n_docs"),
        "redundant": ("fails AND is_gone", "n_docs"),
        "unique_fails": ("failed = bit", "n_docs"),
        "good_lost": ("fails AND NOT is_gone", "n_good"),
        "toxic_lost": ("fails AND NOT is_gone", "n_toxic"),
    }
    aggs = (
        F.expr(f"sum(IF({condition}, {column}, 0))").alias(name)
        for name, (condition, column) in metrics.items()
    )
    report = steps.groupBy("part", "filter_order", "step", "bit").agg(*aggs)
    return report.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))
    ).drop("bit")
