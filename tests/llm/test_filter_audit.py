"""Test the filter audit against a reference implementation that applies the filters sequentially."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from claimladder.llm import filter_audit
from claimladder.llm.filter_audit import audit_filters
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_df,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "text", "lang")
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, docs) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {filter_id for filter_id in failure_flags if failure_flags[filter_id]}


def expected(docs, labels) -> list[tuple]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated_docs = [
        (lang or "", doc_id, get_failed_filters(doc_id, text or "", docs))
        for doc_id, text, lang in docs
    ]
    rows, shapley = [], Counter()
    for group in {doc[0] for doc in evaluated_docs}:
        group_docs = [doc[1:] for doc in evaluated_docs if doc[0] == group]
        for order in map("".join, permutations("ABCDE")):
            remaining_docs = group_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining_docs
                    if filter_id in failed_filters
                ]
                remaining_docs = [
                    doc for doc in remaining_docs if filter_id not in doc[1]
                ]
                failure_sets = [
                    failed_filters
                    for _, failed_filters in group_docs
                    if filter_id in failed_filters
                ]
                counts = (
                    len(remaining_docs),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({filter_id}),
                )
                rows.append(
                    (
                        group,
                        order,
                        step,
                        *counts,
                        *(
                            sum(i in ids for i in removed_ids)
                            for ids in (good_ids, toxic_ids)
                        ),
                    )
                )
                shapley[group, filter_id] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def test_edge_case_rows_borderline_texts_and_conflicting_columns(spark):
    half_unique_text = " ".join(f"w{i % 100}" for i in range(200))
    borderline_texts = [
        half_unique_text,
        f"{half_unique_text} w1",
        half_unique_text[3:],
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        "É" * 9,
        "a|b",
        "a\xa0a a",
    ]
    texts = build_edge_case_documents() + list(enumerate(borderline_texts, 30))
    docs = [(*doc, ["en", None, "", "fr"][i % 4]) for i, doc in enumerate(texts)]
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (2, None, 1),
        (None, 1, 1),
        (11, 1, None),
        (31, 1, 0),
        (99, 1, 1),
    ]
    docs_df = with_conflicting_columns(create_df(spark, docs, COLUMNS)).selectExpr(
        "*", "1 AS part", "2 AS hash", "3 AS failed"
    )
    assert_same_rows(
        audit_filters(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
        expected(docs, labels),
    )


def test_skewed_duplicates_and_hash_collisions_with_salted_joins(
    large_spark, monkeypatch
):
    monkeypatch.setattr(filter_audit, "BYTES_PER_SALT", 9_000)
    monkeypatch.setattr(filter_audit, "text_hash", lambda: F.xxhash64("text") % 4)
    rng = random.Random(1)
    texts = [
        generate_text(seed, rng.choice([20, 300]), rng.choice([9, 5000]))
        + "#" * (seed % 2)
        for seed in range(150)
    ]
    docs = [
        (n, texts[0] if n % 3 == 1 else rng.choice(texts), rng.choice(["en", "de"]))
        for n in range(300)
    ]
    labels = [(n, rng.randrange(2), rng.randrange(2)) for n in range(0, 300, 2)]
    result = audit_filters(
        create_df(large_spark, docs, COLUMNS),
        large_spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert_same_rows(result, expected(docs, labels))


def test_custom_filters_without_labels(spark):
    docs_df = create_df(
        spark,
        [(1, "x", "a"), (2, "x", "a"), (3, "x", None), (4, "y", "b")],
        ("doc_id", "text", "source"),
    )
    result = audit_filters(
        docs_df.withColumn("all", F.lit("")),
        filters={"S": F.col("source") == "a"},
        part="all",
    )
    expected_steps = [
        ("SE", 1, 2, 2, 0, 1, 3),
        ("SE", 2, 1, 1, 1, 1, 3),
        ("ES", 1, 2, 2, 0, 1, 3),
        ("ES", 2, 1, 1, 1, 1, 3),
    ]
    assert_same_rows(result.drop("part", "good_lost", "toxic_lost"), expected_steps)
    with pytest.raises(ValueError, match="other than E"):
        audit_filters(docs_df, filters={"E": F.lit(True)})


def test_empty_table(spark):
    assert (
        audit_filters(
            create_df(spark, [], COLUMNS), spark.createDataFrame([], LABELS_SCHEMA)
        ).collect()
        == []
    )
