import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimladder.sources.scratch import materialized
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    create_df,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(900, 30)
FOOTER = "Thank you for reading this made-up page."


def write_tables(spark, data_dir, docs) -> str:
    docs.write.parquet(str(data_dir / "documents"))
    create_df(spark, [(1, QUESTION)], ("item_id", "text")).write.parquet(
        str(data_dir / "benchmark")
    )
    labels = spark.createDataFrame(
        [(100, 1), (101, 1), (110, 0)], "doc_id long, quality int"
    )
    labels.write.parquet(str(data_dir / "labels"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = build_edge_case_documents() + [
        (doc_id, f"{generate_text(doc_id, 300, line_words=300)}\n{FOOTER}")
        for doc_id in range(100, 104)
    ]
    # Synthetic cases: a low-quality document, a near duplicate and a leaked benchmark question.
    rows += [
        (110, generate_text(110, 80).replace(" ", "### ")),
        (111, apply_random_edits(generate_text(100, 300, line_words=300), 1, 2)),
    ]
    rows += [(112, f"{generate_text(112, 100)} {QUESTION}")]
    docs = with_conflicting_columns(create_df(spark, rows)).withColumns(
        {"n_chars": F.length("text"), "n_lines": F.lit(0)}
    )
    data_dir = write_tables(spark, tmp_path, docs)
    columns = docs.columns
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialized(stage(spark, docs, data_dir))
        results.append(docs.collect())

    quality_ids, line_dedup_ids, near_dedup_ids, decontaminated_ids, packed_ids = (
        {row.doc_id for row in result} for result in results
    )
    assert (
        quality_ids
        == line_dedup_ids
        == {1, 2, 3, None, -5, 2**62, 17, 100, 101, 102, 103, 111, 112}
    )
    assert [row.doc_id for row in results[1] if FOOTER in row.text] == [103]
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert line_dedup_ids - near_dedup_ids == {2, 111}
    assert near_dedup_ids - decontaminated_ids == {112}
    assert packed_ids == decontaminated_ids
    assert_columns_preserved(results[3])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, create_df(spark, []))
        ).collect()
        == []
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    rows = [
        (100, generate_text(100, 300)),
        (101, generate_text(101, 300)),
        (102, "Too short."),
        (103, f"{generate_text(103, 80)} {QUESTION}"),
    ]
    data_dir = write_tables(spark, tmp_path, create_df(spark, rows))
    work_dir = str(tmp_path / "work")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir, work_dir).collect()
    } == {100, 101}
