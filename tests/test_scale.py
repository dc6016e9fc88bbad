"""Scalability tests for skew handling, pruning and physical plan shape."""

import re

import pytest
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs import feeds
from claimladder.operators import development, joins, reconciliation, screening
from claimladder.plans import handling, portfolio, reserving, stewardship, views
from claimladder.sources.scratch import checkpointed
from claimladder.streaming.runner import drain, deduplicate_stream
from tests.comparing import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def skewed(large_spark):
    """Return a skewed DataFrame (1/3 on one hot key, 1/6 null keys) and a lookup table missing some keys."""
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    key_expr = "CASE WHEN id < 4000 THEN 0 WHEN id >= 6000 THEN id END AS key"
    df = large_spark.range(12_000).selectExpr(
        "id", key_expr, "pmod(id, 12) AS month", "1 AS amount"
    )
    return df, large_spark.range(10_000).selectExpr("id AS key", "pmod(id, 5) AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup = skewed
    assert_same_rows(
        joins.lookup_join(df, lookup, ["key"], ["id"], how), df.join(lookup, "key", how)
    )


def test_detail_join_matches_left_join_without_extra_rows_for_empty_salts(skewed):
    df, lookup = skewed
    assert_same_rows(
        joins.detail_join(lookup, df, ["key"], ["month"]),
        lookup.join(df, "key", "left"),
    )


def test_bloom_prefilter_bounds_false_positives_and_has_no_false_negatives(
    skewed, monkeypatch
):
    df, lookup = skewed
    lookup = lookup.where("label = 0")
    matches = df.join(lookup, "key", "left_semi").select("id")
    for n_words, max_false_positives in [(joins.SIEVE_WORDS, 1), (210, 720), (1, 7200)]:
        monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
        filtered = joins.bloom_prefilter(df, lookup, "key").select("id")
        assert matches.subtract(filtered).isEmpty()
        assert 0 <= filtered.count() - matches.count() <= max_false_positives


def test_large_lookup_is_pruned_to_micro_batch_keys(spark, tmp_path):
    lookup = spark.range(3_000_000).selectExpr("id AS key", "-id AS label")
    pruned_counts = []
    spark.range(60).selectExpr("nullif(pmod(id, 12) - 2, -2) AS key").write.parquet(
        str(tmp_path / "feed")
    )

    def record_pruned_count(batch_df, batch_id: int) -> None:
        pruned_counts.append(joins.prune_lookup(lookup, batch_df, "key").count())

    feed = spark.readStream.schema("key long").parquet(str(tmp_path / "feed"))
    drain(
        feed.writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        ).foreachBatch(record_pruned_count)
    )
    assert pruned_counts == [10]
    assert joins.prune_lookup(lookup, lookup, "key") is lookup


def test_hot_and_null_keys_are_spread_across_partitions(skewed):
    def get_max_partition_fraction(joined) -> float:
        partition_sizes = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("label"))
            .collect()
        )
        return max(row[1] for row in partition_sizes) / 12_000

    df, lookup = skewed
    assert get_max_partition_fraction(df.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(joins.lookup_join(df, lookup, ["key"], ["id"]))
        < 1 / 6
    )


def test_aqe_splits_partition_skewed_by_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 400_000, numPartitions=8).selectExpr(
        "IF(id < 100, id, 0) AS key", "1 AS amount"
    )
    joined = joins.lookup_join(
        df,
        session.range(100).selectExpr("id AS key", "id AS label"),
        ["key"],
        ["amount"],
    )
    total = joined.agg(F.count("label"))
    assert total.collect()[0][0] == 400_000
    assert "skew=true" in get_executed_plan(total)


def test_duplicate_snapshots_are_spread_across_partitions(large_spark, skewed, worked):
    book = Book.at(large_spark, worked)
    zeros = ("0D AS case_reserve_amount", "0D AS expense_reserve_amount")
    snapshots = large_spark.range(12_000).selectExpr(
        "'CL4' AS claim_id", "DATE '2023-12-02' AS valuation_date", *zeros
    )
    incurred = development.claim_incurred(
        book.claims, book.payments, snapshots, book.calendar
    )
    pdf = (
        incurred.withColumn("task", F.spark_partition_id())
        .where("claim_id = 'CL4'")
        .toPandas()
    )
    assert pdf.drop(columns="task").value_counts().to_dict() == {
        ("CL4", 2023, 2023, 1, 0, 0, 0): 12_000
    }
    assert pdf.task.value_counts().max() < 12_000 / 4


def test_countable_relations_skip_snapshot_joins_and_share_one_spine(
    large_spark, skewed, worked
):
    book = Book.at(large_spark, worked)
    relations = views.countable_relations(book)
    assert relations["cumulative_paid"] is relations["development_axes"]
    assert not re.search(
        "Join|Exchange", get_executed_plan(relations["enrich_reserves"])
    )
    assert "raw_claims" not in get_executed_plan(relations["enrich_payments"])
    duplicated_book = book.with_sources(
        {"raw_claims": book.source("raw_claims").union(book.source("raw_claims"))}
    )
    assert (
        views.countable_relations(duplicated_book)["enrich_reserves"].count()
        == 2 * book.reserves.count()
    )


def test_validation_scans_and_shuffles_snapshots_once(large_spark, skewed, awkward):
    book = Book.at(large_spark, awkward)
    plan = get_executed_plan(
        screening.validate_rows(book.reserves, "raw_reserve_snapshot", book.claims)
    )
    assert (
        plan.count("raw_reserve_snapshot") == 1
        and plan.count("Exchange hashpartitioning") == 2
    )


def test_unique_key_check_does_not_shuffle_comment_column(large_spark, skewed, awkward):
    plan = get_executed_plan(stewardship.check_unique_keys(large_spark, awkward))
    assert not re.search("(Exchange|Aggregate).*comment", plan)


def test_reading_merged_reserves_does_not_shuffle_history(large_spark, skewed, awkward):
    above_scan, bucketed, _ = get_executed_plan(
        feeds.merge_reserves(large_spark, awkward)
    ).partition("Bucketed: true")
    assert bucketed and "Exchange" not in above_scan


def test_duplicate_detection_ignores_chance_matches_in_large_fleet_policy(spark):
    def build_claims(n_claims: int, prefix: str, policy_expr: str):
        return spark.range(n_claims).selectExpr(
            f"concat('{prefix}', id) AS claim_id",
            f"{policy_expr} AS policy_number",
            "DATE '2020-01-01' + int(pmod(xxhash64(1, id), 365)) AS accident_date",
            "accident_date + int(pmod(xxhash64(2, id), 3)) AS reported_date",
            "string(pmod(xxhash64(3, id), 4)) AS loss_type",
            "pmod(xxhash64(4, id), 60) AS claimant_age",
        )

    claims = joins.union_by_name(
        [
            build_claims(90_000, "F", "'fleet'"),
            build_claims(900, "A", "string(id)"),
            build_claims(50, "B", "string(id)"),
        ]
    )
    duplicates = reconciliation.find_duplicate_claims(claims).select(
        "claim_id", "first_claim_id"
    )
    assert_same_rows(duplicates, [(f"B{i}", f"A{i}") for i in range(50)])
    assert (
        reconciliation.find_duplicate_claims(claims, max_chance_matches=9).count()
        > 9000
    )


def test_hot_key_is_preaggregated_before_shuffle_join(skewed):
    df, lookup = skewed
    hot_key_df = joins.preaggregated_join(
        df.drop("id"), lookup, "key", ["amount"]
    ).where("key = 0")
    assert tuple(hot_key_df.agg(F.count("*"), F.sum("amount")).first()) == (12, 4000)


def test_deduplicate_stream_drops_duplicates_locally_before_shuffle(spark):
    df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "IF(id < 3, string(id), NULL) AS key"
    )
    deduplicated = deduplicate_stream(df)
    assert "MapInArrow" in get_executed_plan(deduplicated).partition("Exchange")[2]
    assert_same_rows(deduplicated, [(None,), ("0",), ("1",), ("2",)])


def test_recomputing_lost_shuffle_files_returns_same_rows(large_spark, skewed):
    df, lookup = skewed
    joined = joins.lookup_join(checkpointed(df.distinct()), lookup, ["key"], ["id"])
    expected = joined.collect()
    spark_env = large_spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(joined, expected)


def test_lookup_is_broadcast_only_when_small(spark, large_spark, sample):
    assert "hashpartitioning" not in get_executed_plan(
        views.enrich_reserves(spark, sample)
    )
    assert re.search(
        r"Join \[claim_id#\d+, _salt",
        get_executed_plan(views.enrich_reserves(large_spark, sample)),
    )


def test_triangle_pushes_down_december_filter_and_prunes_columns(
    large_spark, skewed, sample
):
    plan = get_executed_plan(
        reserving.build_incurred_triangle(Book.at(large_spark, sample))
    )
    assert (
        "GreaterThanOrEqual(valuation_date,2020-12-01),LessThan(valuation_date,2021-01-01)"
        in plan
    )
    assert "loss_type" not in plan and "payment_id" not in plan
    assert not re.search(r"Window .*claim_id", plan)


@pytest.mark.parametrize(
    "query",
    [views.development_axes, reserving.formula_reserves, portfolio.earn_exposure],
)
def test_dense_series_are_generated_after_last_shuffle(large_spark, sample, query):
    above_generator = get_executed_plan(query(large_spark, sample)).partition(
        "Generate explode(sequence"
    )[0]
    assert "Exchange" not in above_generator and "Sort" not in above_generator


def test_large_losses_applies_window_group_limit_before_shuffle(large_spark, sample):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(portfolio.large_losses(large_spark, sample)),
    )


@pytest.mark.parametrize(
    "query",
    [
        views.claim_month_spine,
        views.cumulative_paid,
        reserving.paid_as_of,
        reserving.carried_reserve_triangle,
        portfolio.macro_factors,
        handling.open_claim_inventory,
        handling.payment_claim_status,
        stewardship.exposure_reconciliation,
    ],
)
def test_range_and_as_of_queries_avoid_nested_loop_joins_and_python_udfs(
    large_spark, sample, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas",
        get_executed_plan(query(large_spark, sample)),
    )
