"""Run the queries on the sample corpus, compare them with their reference SQL and check their physical plans."""

import duckdb
import pytest

from claimladder.llm import queries, sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query, definition",
    [
        (queries.benchmark_decontamination, sql.BENCHMARK_DECONTAMINATION),
        (queries.warc_archive, sql.WARC_ARCHIVE),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
        (queries.line_dedup, sql.LINE_DEDUP),
        (queries.spelling_variants, sql.SPELLING_VARIANTS),
        (queries.filter_interaction_audit, sql.FILTER_INTERACTION_AUDIT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, definition):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages", "labels"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
        expected = conn.sql(definition)
        result = query(spark, sample)
        types = [
            str(dtype).lower().replace("varchar", "string").replace("integer", "int")
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_decontamination, queries.license_scan, queries.quality_rules],
)
def test_scan_query_uses_single_pass_without_shuffle(spark, sample, query):
    plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
