"""Exact prefix filter that generates candidate pairs within a large family of similar texts.

Pages generated from one template often collide in LSH buckets, yet few are near duplicates. Only combinations of
shingles can distinguish them. Shingles that occur in the same set of members, such as those around one template slot,
are merged into one *feature*, and all members sort their features in the same order, rarest first. Two similar members
have the same sequence of shared features and can skip only a small amount of weight along it. Each member therefore
enumerates every feasible prefix path, extending it until few members are expected to share it, and is compared only
with members that emit the same path. The template bounds the number of paths per page, regardless of the page count.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.operators.joins import lookup_join
from claimladder.sources.scratch import materialized

# Budget of multi-feature paths per member, increased by one for each tile of its family. Beyond that, it is cheaper to
# compare the member against the whole family.
_LONG_PATHS = 128

# Paths whose members fill at most this fraction of a tile are coalesced into shared candidate blocks.
_SMALL_SHARE = 1 / 16

_EMPTY_PATH, _UNFILTERED_GUESTS, _UNFILTERED_HOSTS = range(3)
_PATHS_SCHEMA = (
    "family long, pivot long, node long, root long, load double, total double,"
    " path long, reach double, may_host boolean, may_visit boolean"
)


class Feature(NamedTuple):
    n_holders: int
    key: int
    weight: float


def enumerate_prefix_paths(
    features: Sequence[Feature], min_overlap: float, n_members: int, tile_nodes: int
) -> list[tuple[int, float]] | None:
    """Return the hash and maximum overlap of each path that can reach `min_overlap`, or None if there are too many.

    The stopping condition depends only on the path, so two similar members both emit the path of their shared features.
    """
    suffix_weights = [
        *accumulate((feature.weight for feature in reversed(features)), initial=0.0)
    ][::-1]
    paths = []
    stack = [(_EMPTY_PATH, 0, 0.0, n_members)]
    budget = _LONG_PATHS + n_members // tile_nodes
    while stack:
        path, start, overlap, expected_members = stack.pop()
        if expected_members <= tile_nodes:
            paths.append((path, overlap + suffix_weights[start]))
            continue
        if overlap >= min_overlap:
            paths.append((path, overlap))
        for i in range(start, len(features)):
            if overlap + suffix_weights[i] < min_overlap:
                break
            if start and (budget := budget - 1) < 0:
                return None
            frequency, key, weight = features[i]
            child_path = (
                xxhash.xxh3_64_intdigest(key.to_bytes(8, signed=True), path) >> 1
            )
            stack.append(
                (
                    child_path,
                    i + 1,
                    overlap + weight,
                    expected_members * frequency / n_members,
                )
            )
    return paths


def _with_features(members: DataFrame) -> DataFrame:
    """Add `traits` (features shared with another class) and `common` (weight of shingles too frequent to filter on)."""
    shingles = F.arrays_zip("shingles", "weights", "frequencies")
    max_frequency = F.col("n_members") / 2
    common_weights = F.filter(
        shingles, lambda shingle: shingle["frequencies"] > max_frequency
    )["weights"]
    split_columns = {
        "common": F.aggregate(
            common_weights, F.lit(0.0), lambda acc, weight: acc + weight
        ),
        "telling": F.filter(
            shingles, lambda shingle: shingle["frequencies"] <= max_frequency
        ),
    }
    members = materialized(
        members.withColumns(split_columns).drop("shingles", "weights", "frequencies")
    )
    rare_shingles = members.select("family", "node", "root", F.inline("telling"))
    shingle_stats = rare_shingles.groupBy("family", "shingles").agg(
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64("node")).alias("key"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
    )
    features = (
        lookup_join(
            rare_shingles,
            materialized(shingle_stats.filter("is_mixed")),
            ["family", "shingles"],
            ["node"],
            "inner",
        )
        .groupBy("family", "node", "n_holders", "key")
        .agg(F.sum("weights").alias("weight"))
        .groupBy("family", "node")
        .agg(F.sort_array(F.collect_list(F.struct(*Feature._fields))).alias("traits"))
    )
    return members.drop("telling").join(features, ["family", "node"], "left")


def _emit_path_rows(
    threshold: float, tile_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per member and path. `reach` is the maximum total weight of a node it can match on that path."""

    def emit_member_rows(member: dict) -> Iterator[dict]:
        total = member["total"]
        common_weight = member["common"]
        is_outside_pivot_class = member["root"] != member["pivot"]
        features = [Feature(**feature) for feature in member["traits"] or ()]
        min_overlap = (
            threshold
            / (1 + threshold)
            * (total + max(member["lightest"], threshold * total))
            - common_weight
        )
        paths = enumerate_prefix_paths(
            features, min_overlap, member["n_members"], tile_nodes
        )
        total_feature_weight = sum(feature.weight for feature in features)
        is_filtered = paths is not None
        entries = [
            (path, weight, True, is_outside_pivot_class) for path, weight in paths or ()
        ]
        entries.append(
            (
                _UNFILTERED_GUESTS,
                total_feature_weight,
                True,
                is_outside_pivot_class and not is_filtered,
            )
        )
        if is_outside_pivot_class == is_filtered:
            entries.append(
                (
                    _UNFILTERED_HOSTS,
                    total_feature_weight,
                    not is_outside_pivot_class,
                    is_outside_pivot_class,
                )
            )
        base_row = {
            name: member[name]
            for name in ("family", "pivot", "node", "root", "load", "total")
        }
        for path, weight, can_index, can_probe in entries:
            max_match_weight = (common_weight + weight) * (1 + 1 / threshold) - total
            yield base_row | {
                "path": path,
                "reach": max_match_weight,
                "may_host": can_index,
                "may_visit": can_probe,
            }

    for batch in batches:
        for start in range(0, len(batch), tile_nodes):
            members = batch.slice(start, tile_nodes).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [row for member in members for row in emit_member_rows(member)]
            )


def build_candidate_blocks(
    members: DataFrame, threshold: float, tile_nodes: int
) -> DataFrame:
    """Build small blocks (`circle`) per family so that every cross-class match is a probe-index pair in some block.

    `members` has one row per `family` and `node`: its class `root`, its `load`, its vector (`total`, `shingles`,
    `weights`, `frequencies`), and the family's `n_members`, minimum total (`lightest`) and largest class (`pivot`).
    In the result, `is_guest` marks the probe side and `is_host` the index side. Members of the pivot class are never
    on the probe side, so they are not compared with each other.
    """
    path_rows = materialized(
        _with_features(members).mapInArrow(
            partial(_emit_path_rows, threshold, tile_nodes), _PATHS_SCHEMA
        )
    )
    min_probe_node = F.min(F.when(F.col("may_visit"), F.col("node")))
    candidate_paths = (
        path_rows.groupBy("family", "path")
        .agg(
            F.when(F.count("*") <= _SMALL_SHARE * tile_nodes, min_probe_node)
            .otherwise(F.xxhash64("family", "path"))
            .alias("circle"),
            F.max(F.when(F.col("may_visit"), F.col("reach"))).alias("longest_reach"),
            F.min(F.when(F.col("may_host"), F.col("total"))).alias("lightest"),
            (F.min("root") < F.max("root")).alias("is_mixed"),
        )
        .filter("is_mixed AND lightest <= longest_reach")
    )
    return (
        lookup_join(
            path_rows,
            materialized(candidate_paths),
            ["family", "path"],
            ["node"],
            "inner",
        )
        .groupBy("pivot", "circle", "node", "root", "load")
        .agg(
            F.expr("bool_or(may_host AND total <= longest_reach) AS is_host"),
            F.expr("bool_or(may_visit AND reach >= lightest) AS is_guest"),
        )
        .filter("is_host OR is_guest")
    )
