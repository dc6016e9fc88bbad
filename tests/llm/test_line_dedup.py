import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from claimladder.llm.line_dedup import (
    drop_repeated_lines,
    hash_lines,
    without_repeated_lines,
)
from tests.llm.brute_force import ASCII_LOWERCASE_TABLE
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_df,
    build_edge_case_documents,
    with_conflicting_columns,
)

RESULT = ("doc_id", "text", "n_lines", "n_dropped")


def expected(docs) -> Counter:
    def normalise(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    results = Counter()
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_frequent_line_is_retained_only_in_last_document(spark):
    notice = "Twenty letters here."
    short = "Nineteen letters..."
    accented = "Élan is not élan, says this line"
    docs = [
        (1, f"{notice}\nfirst\n{short}\n{accented}"),
        (2, f"second\n \t{notice.upper()}\r\n{short}\n{accented}\n"),
        (3, f"{notice}\n{short}\n{notice}\n{accented.lower()}"),
        (0, notice),
    ]
    result = (
        without_repeated_lines(create_df(spark, docs).withColumn("n_chars", F.lit(-1)))
        .orderBy("doc_id")
        .collect()
    )
    expected_texts = [
        "",
        f"first\n{short}\n{accented}",
        f"second\n{short}\n{accented}\n",
        docs[2][1],
    ]
    assert [tuple(row) for row in result] == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)
    ]


def test_deduplicates_skewed_lines_with_shuffle_joins(large_spark):
    rng = random.Random(1)
    lines = [f"This is the made-up line number {i}" for i in range(900)]
    docs = [
        (
            n,
            "\n".join(
                rng.choices(lines, k=3) + ["A footer on many a page"] * (n % 3 == 0)
            ),
        )
        for n in range(900)
    ]
    assert to_multiset(
        drop_repeated_lines(create_df(large_spark, docs)).collect(), *RESULT
    ) == expected(docs)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = build_edge_case_documents() + [
        (21, "one line that comes very often"),
        (22, "ONE line that comes very often "),
    ]
    input_df = with_conflicting_columns(create_df(spark, docs)).withColumn(
        "n_lines", F.lit("old")
    )
    result = drop_repeated_lines(input_df).collect()
    assert to_multiset(result, *RESULT) == expected(docs)
    assert_columns_preserved(result)


def test_handles_empty_input_and_plans_have_no_python_operators(spark, sample):
    assert drop_repeated_lines(create_df(spark, [])).collect() == []
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    for result in (hash_lines(docs), drop_repeated_lines(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
        )
