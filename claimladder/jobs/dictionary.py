"""Build a data dictionary with the catalog description and data profile of every published column."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.jobs import catalog, feeds, payments
from claimladder.jobs.catalog_cycle import store_and_publish
from claimladder.operators.joins import union_by_name
from claimladder.operators.profiling import column_profile
from claimladder.session import run_concurrently
from claimladder.sources.scratch import checkpointed, materialized
from claimladder.sources.warehouse import Warehouse


def _profile_relation(
    reader: SparkSession, namespace: str, layer: str, name: str
) -> DataFrame:
    df = reader.table(f"{namespace}.{name}")
    metadata = {
        field.name: [field.dataType.simpleString(), field.metadata.get("comment")]
        for field in df.schema
    }
    column_metadata = F.from_json(
        F.lit(json.dumps(metadata)), "map<string,array<string>>"
    )[F.col("column_name")]
    profile_df = column_profile(df, counts_doubles=False).select(
        F.lit(name).alias("relation"),
        "column_name",
        F.lit(layer).alias("layer"),
        column_metadata[0].alias("data_type"),
        F.lit(reader.catalog.getTable(f"{namespace}.{name}").description).alias(
            "relation_comment"
        ),
        column_metadata[1].alias("column_comment"),
        *("n_rows", "n_null", "n_distinct"),
    )
    return checkpointed(profile_df)


def read_dictionary(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per column of the 19 relations, read from the catalog in a fresh session.

    Each relation is scanned once. Distinct counts are exact, but skipped for doubles, where they are uninformative.
    """
    reader = spark.newSession()
    relations = [
        (layer, name) for layer, names in catalog.LAYERS.items() for name in names
    ]
    profiles = run_concurrently(
        reader,
        [
            partial(_profile_relation, reader, namespace, *relation)
            for relation in relations
        ],
    )
    return materialized(union_by_name(profiles).coalesce(1), spark)


def data_dictionary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a book, merge its three feeds, and list every column with its description, type and counts.

    The merges run as separate jobs and rebuild no marts, so views show the merged sources while marts keep their initial
    build. Every run restarts from the raw tables; use `read_dictionary` to inspect a namespace's current state.
    """
    warehouse = Warehouse.open(spark, target, "data_dictionary")
    namespace = store_and_publish(warehouse, source, namespace)
    for merge in (
        feeds.merge_claims,
        feeds.merge_reserves,
        payments.incremental_payments,
    ):
        merge(spark, source, warehouse.root)
    return read_dictionary(spark, namespace)
