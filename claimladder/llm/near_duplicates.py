"""Cluster near-duplicate documents by the similarity of their TF-IDF weighted shingles.

1. Compute each shingle's document frequency over the whole corpus.
2. Collapse exact duplicates into one node. Prune texts with so much weight in unique shingles that they cannot reach
   the threshold with any other text.
3. Compute a weighted MinHash signature (consistent weighted sampling) for each remaining node and split it into LSH
   bands. Nodes that match in a band share a bucket.
4. Group buckets by their highest-degree node, the pivot. Verify each group by exact weighted Jaccard similarity, in
   tiles of bounded size. Pairs that are already connected are skipped, so n near duplicates take about n comparisons
   and yield n edges.
5. Merge the edges of all groups into classes. Multi-tile groups that still contain several classes are merged into
   families, one per template, whose members are compared within the candidate blocks of an exact prefix filter. The
   final classes are the connected components of all edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.llm.blocks import DocumentBlocks
from claimladder.llm.components import connected_components
from claimladder.llm.documents import row_key, unused_column_name, text_or_empty
from claimladder.llm.prefix_filter import build_candidate_blocks
from claimladder.llm.tasks import SLICE_BYTES, slice_by_bytes, list_array
from claimladder.llm.weighted_minhash import (
    Shingles,
    Vector,
    band_keys,
    consistent_samples,
    overlap_upper_bounds,
    tf_idf,
)
from claimladder.llm.words import counts_to_bounds, segment_ids
from claimladder.operators.joins import lookup_join
from claimladder.sources.scratch import (
    materialized,
    shuffles_released,
    hash_row_position,
)

# Floating-point tolerance, so a similarity equal to the threshold passes regardless of summation order.
_TOLERANCE = 1e-9
_TEMPLATE_SHINGLES = 5
_NODES_SCHEMA = (
    "digest binary, total double, shingles array<long>, weights array<double>, frequencies array<long>,"
    " bands array<long>"
)


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection. The default bands miss 1 in 14,000 pairs exactly at the threshold.

    `tile_nodes`, `tile_bytes` and `block_bytes` control task size and do not affect which pairs are candidates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_samples: int = 5
    tile_nodes: int = 256
    tile_bytes: int = 8 << 20
    block_bytes: int | None = None

    def __post_init__(self):
        if not 2 * _TOLERANCE < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def _with_frequencies(
    docs: DataFrame, n_documents: int, settings: NearDedupSettings
) -> DataFrame:
    """Return each row's key and digest, plus its text and shingle frequencies if enough of its weight is shared."""

    def count_block_frequencies(block: pa.Table) -> tuple[np.ndarray, ...]:
        shingles = Shingles(block["text"], settings.shingle_words)
        return (
            shingles.keys,
            shingles.keys,
            shingles.keys >> 32,
            np.bincount(shingles.key_at),
        )

    def sum_counts_by_key(
        low_bits: np.ndarray, middle_bits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        key_indices = np.unique(
            middle_bits.astype(np.int64) << 32 | low_bits, return_inverse=True
        )[1]
        return np.bincount(key_indices, counts).astype(np.int64)[key_indices]

    def annotate_block(block: pa.Table, frequency_buffer: pa.Buffer) -> pa.Table:
        shingles = Shingles(block["text"], settings.shingle_words)
        frequencies = np.frombuffer(frequency_buffer, np.int64)[shingles.key_at]
        weights = tf_idf(shingles.counts, frequencies, n_documents)
        row_indices = segment_ids(shingles.bounds)
        margins = weights * ((frequencies > 1) - settings.threshold + _TOLERANCE)
        is_candidate = np.bincount(row_indices, margins, len(block)) > 0
        bounds = counts_to_bounds(np.diff(shingles.bounds) * is_candidate)
        return (
            block.select(["row", "digest"])
            .append_column(
                "text",
                block["text"].take(pa.array(np.arange(len(block)), mask=~is_candidate)),
            )
            .append_column(
                "frequencies",
                list_array(bounds, frequencies[is_candidate[row_indices]]),
            )
        )

    digest = F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))
    keyed_docs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        row_key().alias("row"),
        digest.alias("digest"),
    )
    blocks = DocumentBlocks(keyed_docs, settings.block_bytes)
    frequencies = blocks.look_up(
        count_block_frequencies, [np.uint32, np.uint16, np.uint32], sum_counts_by_key
    )
    schema = "row struct<doc_id: long, text_hash: long>, digest binary, text string, frequencies array<long>"
    return blocks.map(annotate_block, schema, [frequencies])


def _compute_sketches(
    n_documents: int, settings: NearDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            texts = batch[row_slice]
            shingles = Shingles(texts["text"], settings.shingle_words)
            frequencies = texts["frequencies"].flatten().to_numpy()
            all_weights = tf_idf(shingles.counts, frequencies, n_documents)
            nodes = []
            for row, n_copies in enumerate(texts["n_copies"].to_numpy()):
                doc_slice = slice(*shingles.bounds[row : row + 2])
                weights = all_weights[doc_slice]
                is_shared = frequencies[doc_slice] > n_copies
                if (
                    weights[is_shared].sum()
                    < (settings.threshold - _TOLERANCE) * weights.sum()
                ):
                    continue
                hashes = shingles.keys[shingles.key_at[doc_slice]]
                signature = consistent_samples(
                    hashes, weights, settings.n_bands * settings.band_samples
                )
                nodes.append(
                    {
                        "digest": texts["digest"][row].as_py(),
                        "total": weights.sum(),
                        "shingles": hashes[is_shared].view(np.int64),
                        "weights": weights[is_shared],
                        "frequencies": frequencies[doc_slice][is_shared],
                        "bands": band_keys(signature, settings.n_bands),
                    }
                )
            if nodes:
                yield pa.RecordBatch.from_pylist(nodes)


def _build_nodes(
    annotated: DataFrame, n_documents: int, settings: NearDedupSettings
) -> DataFrame:
    """Build a node id and vector for each distinct candidate text. `load` is the fraction of a tile it occupies."""
    load = F.greatest(
        16.0 * F.size("shingles") / settings.tile_bytes, F.lit(1 / settings.tile_nodes)
    )
    return (
        annotated.filter("text IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_copies"),
            *(F.first(name).alias(name) for name in ("text", "frequencies"))
        )
        .mapInArrow(partial(_compute_sketches, n_documents, settings), _NODES_SCHEMA)
        .withColumns(
            {"node": F.monotonically_increasing_id(), "load": F.least(load, F.lit(0.5))}
        )
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group LSH buckets by `pivot` and hash-partition each group's other nodes into `n_tiles` tiles."""
    entries = nodes.select("node", "load", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = lookup_join(entries, bucket_sizes, ["bucket"], ["node"], "inner")
    collisions = materialized(
        collisions.withColumn("degree", F.sum("size").over(Window.partitionBy("node")))
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(F.struct("degree", "node"))["node"].alias("pivot")
    )
    members = lookup_join(collisions, pivots, ["bucket"], ["node"], "inner").filter(
        "node <> pivot"
    )
    members = materialized(members.select("pivot", "node", "load").distinct())
    large_groups = (
        members.groupBy("pivot")
        .agg(F.ceil(F.sum("load")).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    return (
        lookup_join(members, large_groups, ["pivot"], ["node"])
        .fillna({"n_tiles": 1})
        .withColumn("tile", F.pmod(F.xxhash64("node"), "n_tiles"))
    )


def _verify_candidates(
    tiles: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Merge the classes (identified by `root`) of similar nodes that share a tile and a bucket.

    A pair is compared only if at least one node has `is_open` set. The pivot is the root of the class containing it.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("is_apart", "ascending"), ("node", "ascending"), ("is_open", "ascending")]
        )
        roots = tile["root"].to_numpy().copy()
        totals = tile["total"].to_numpy()
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        vectors = [
            Vector(total, shingles.view(np.uint64), weights)
            for total, shingles, weights in zip(
                totals, tile["shingles"].to_numpy(), tile["weights"].to_numpy()
            )
        ]
        max_overlap = overlap_upper_bounds(vectors)
        can_match = max_overlap >= (threshold - 2 * _TOLERANCE) * (
            np.add.outer(totals, totals) - max_overlap
        )
        pivot = tile["pivot"][0].as_py()
        is_pending = np.ones(len(tile), bool)
        for i in np.flatnonzero(tile["is_open"].to_numpy()):
            is_pending[i] = False
            candidates = np.flatnonzero(is_pending & can_match[i] & (roots != roots[i]))
            for j in candidates[(bands[candidates] == bands[i]).any(axis=1)]:
                if (
                    roots[j] != roots[i]
                    and vectors[i].similarity(vectors[j]) >= threshold - _TOLERANCE
                ):
                    target, source = (j, i) if roots[j] == pivot else (i, j)
                    roots[roots == roots[source]] = roots[target]
        return tile.select(["pivot", "n_tiles", "node"]).append_column("root", [roots])

    vectors = nodes.select("node", "total", "shingles", "weights", "bands")
    return (
        lookup_join(tiles, vectors, ["node"], ["pivot", "tile"], "inner")
        .withColumn("is_apart", F.col("root") != F.col("pivot"))
        .groupBy("pivot", "tile")
        .applyInArrow(verify_tile, "pivot long, n_tiles long, node long, root long")
    )


def _merge_groups_into_families(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge groups whose pivots match on a sample of their frequent shingles, as input for `build_candidate_blocks`.

    Groups from the same template overlap, so merging them filters each node only once. Groups are never split, so no
    edge is lost however the families are chosen.
    """
    median = F.array_sort("frequencies")[(F.size("frequencies") / 2).cast("int")]
    frequent_shingles = F.filter(
        "shingles", lambda _, i: F.col("frequencies")[i] >= F.col("median")
    )
    templates = (
        nodes.withColumnRenamed("node", "pivot")
        .join(members.select("pivot").distinct(), "pivot", "left_semi")
        .withColumn("median", F.explode(F.array(median)))
        .select(
            "pivot",
            F.xxhash64(F.slice(frequent_shingles, 1, _TEMPLATE_SHINGLES)).alias(
                "family"
            ),
        )
    )
    merged = lookup_join(members, materialized(templates), ["pivot"], ["node"], "inner")
    merged = materialized(
        merged.select("family", "node", "root")
        .distinct()
        .join(nodes["node", "total"], "node")
    )
    class_stats = merged.groupBy("family", "root").agg(
        F.count("*").alias("size"), F.min("total").alias("total")
    )
    family_stats = class_stats.groupBy("family").agg(
        F.sum("size").alias("n_members"),
        F.min("total").alias("lightest"),
        F.max(F.struct("size", "root"))["root"].alias("pivot"),
    )
    vectors = nodes.select("node", "load", "shingles", "weights", "frequencies")
    return lookup_join(
        merged, materialized(family_stats), ["family"], ["node"], "inner"
    ).join(vectors, "node")


def _build_comparison_tiles(blocks: DataFrame) -> DataFrame:
    """Split each block's probe (`is_guest`) and index (`is_host`) sides into slices, with one tile per slice pair."""

    def count_slices(side_col: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(side_col), F.col("load"))))

    def assign_slice(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    def explode_slices(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    block_keys = ["pivot", "circle"]
    slice_counts = blocks.groupBy(*block_keys).agg(
        count_slices("is_host").alias("n_tiles"),
        count_slices("is_guest").alias("n_visits"),
    )
    members = lookup_join(blocks, slice_counts, block_keys, ["node"], "inner")
    index_side = (
        members.filter("is_host")
        .withColumn("visit", explode_slices("n_visits"))
        .withColumn("home", assign_slice("n_tiles"))
    )
    probe_side = (
        members.filter("is_guest")
        .withColumn("visit", assign_slice("n_visits"))
        .withColumn("home", explode_slices("n_tiles"))
    )
    index_side = index_side.filter(
        ~F.col("is_guest") | (F.col("visit") != assign_slice("n_visits"))
    )
    tiles = index_side.withColumn("is_open", F.lit(False)).unionByName(
        probe_side.withColumn("is_open", F.lit(True))
    )
    return tiles.selectExpr(
        "pivot",
        "n_tiles",
        "xxhash64(circle, home, visit) AS tile",
        "node",
        "root",
        "is_open",
    )


def _find_components(nodes: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the connected components of the verified pairs across all buckets."""
    members = _build_candidate_groups(nodes).select(
        "pivot", "n_tiles", "tile", F.explode(F.array("pivot", "node")).alias("node")
    )
    tiles = members.distinct().withColumns(
        {"root": F.col("node"), "is_open": F.lit(True)}
    )
    edges = materialized(_verify_candidates(tiles, nodes, settings.threshold))
    multi_tile = edges.filter("n_tiles > 1 AND node <> pivot")
    components = connected_components(edges.select("node", "root"))
    if not multi_tile.filter("root <> pivot").count():
        return components
    multi_tile = multi_tile.select("pivot", "node").join(components, "node", "left")
    multi_tile = materialized(multi_tile.withColumn("root", F.coalesce("root", "node")))
    mixed_groups = materialized(
        multi_tile.groupBy("pivot")
        .agg(F.expr("min(root) < max(root) AS is_mixed"))
        .filter("is_mixed")
    )
    if not mixed_groups.count():
        return components
    families = _merge_groups_into_families(
        lookup_join(multi_tile, mixed_groups, ["pivot"], ["node"], "inner"), nodes
    )
    blocks = materialized(
        build_candidate_blocks(
            families, settings.threshold - 2 * _TOLERANCE, settings.tile_nodes
        )
    )
    edges = _verify_candidates(
        _build_comparison_tiles(blocks), nodes, settings.threshold
    )
    return connected_components(components.unionByName(edges.select("node", "root")))


def _assign_classes(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Map each `row` key to `first`, the key of its class's canonical row."""
    n_documents = docs.count()
    with shuffles_released(docs.sparkSession):
        annotated = materialized(_with_frequencies(docs, n_documents, settings))
        nodes = materialized(_build_nodes(annotated, n_documents, settings))
        components = _find_components(nodes, settings)
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("has_no_id"), "row")
    first_by_digest = annotated.groupBy("digest").agg(F.min(sort_key).alias("first"))
    clustered = (
        nodes.select("node", "digest")
        .join(components, "node", "left")
        .join(first_by_digest, "digest")
        .select("digest", "first", F.coalesce("root", "node").alias("root"))
    )
    clustered = materialized(clustered)
    first_by_class = clustered.groupBy("root").agg(F.min("first").alias("class_first"))
    clustered = lookup_join(
        clustered.drop("first"), first_by_class, ["root"], ["digest"], "inner"
    )
    canonical = first_by_digest.join(clustered, "digest", "left").select(
        "digest", F.coalesce("class_first", "first").alias("first")
    )
    rows = annotated.select("row", "digest", hash_row_position().alias("position"))
    members = lookup_join(rows, canonical, ["digest"], ["position"], "inner")
    return members.select("row", F.col("first.row").alias("first"))


def find_near_duplicate_classes(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` (the smallest id in its class) and `kept` (true if canonical).

    Two documents match if their texts are identical or the weighted Jaccard similarity of their shingles meets the
    threshold; classes are the transitive closure of matches. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Shingles in over 1% of the documents are down-weighted to discount boilerplate.

    Null text is treated as empty, texts without words match only if identical, and texts are never truncated. Rows
    with the same id and text get the same result. Null ids sort last, and a text hash breaks ties between duplicate
    ids. Empty input returns an empty result. Other columns are dropped.
    """
    return _assign_classes(docs, settings).selectExpr(
        "row.doc_id", "first.doc_id AS class_id", "row = first AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per class from `find_near_duplicate_classes`, even if that row is duplicated."""
    key_col = unused_column_name(docs, "row")
    canonical_keys = (
        _assign_classes(docs, settings)
        .filter("row = first")
        .select(F.col("row").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
