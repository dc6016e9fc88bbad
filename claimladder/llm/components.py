"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.llm.tasks import prepare_session
from claimladder.operators.joins import lookup_join
from claimladder.sources.scratch import materialized

LINKS_AT_ONCE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column numeric edge list to its `root`, the smallest node ID in its component.

    Roots have no row of their own. The number of iterations grows with the logarithm of the component size, and each
    is materialized. High-degree nodes are safe: minima are aggregated before the shuffle, and joins are salted. Each
    task first contracts its own edges into stars to reduce the number of iterations.
    """
    prepare_session(edges.sparkSession)
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("root"),
    ]
    edges = materialized(
        _contract_edges(edges.select(*endpoints).filter("node <> root").distinct())
    )
    while not _is_star_forest(edges):
        edges = materialized(
            _contract_edges(_small_star(materialized(_large_star(edges))))
        )
    return edges


def _build_local_stars(edges: pa.Table) -> pa.RecordBatch:
    """Connect each node to the smallest node reachable through the given edges."""
    node_ids, endpoints = np.unique(
        np.r_[edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(node_ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch({"node": node_ids[leaves], "root": node_ids[roots[leaves]]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars.

    Components are preserved regardless of partitioning, and the edge count never increases.
    """
    batch_size = LINKS_AT_ONCE

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for offset in range(0, len(batch), batch_size):
                buffer.append(batch.slice(offset, batch_size))
                if (n_buffered := n_buffered + len(buffer[-1])) >= batch_size:
                    yield _build_local_stars(pa.Table.from_batches(buffer))
                    buffer, n_buffered = [], 0
        if buffer:
            yield _build_local_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], ["node"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("least")),
        ["node"],
        ["root"],
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n_links")
    )
    return not node_stats.filter("is_leaf = 1 AND n_links > 1").count()
