import math
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimladder.llm.prefix_filter import (
    Feature,
    enumerate_prefix_paths,
    build_candidate_blocks,
)
from claimladder.llm.tasks import prepare_session
from claimladder.llm.weighted_minhash import Vector, overlap_upper_bounds

WEIGHTS = st.dictionaries(st.integers(0, 11), st.integers(1, 5))
MEMBERS_SCHEMA = (
    "family long, pivot long, n_members long, lightest double, load double, node long, root long, total double,"
    " shingles array<long>, weights array<double>, frequencies array<long>"
)


@settings(max_examples=300, deadline=None, database=None)
@given(WEIGHTS, WEIGHTS, st.integers(1, 1200))
def test_overlapping_members_share_prefix_path_that_bounds_overlap(
    left, right, tile_nodes
):
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    feature_lists = (
        sorted(Feature(2 + 40 * key, key, weight) for key, weight in weights.items())
        for weights in (left, right)
    )
    path_lists = [
        enumerate_prefix_paths(features, overlap, 1000, tile_nodes)
        for features in feature_lists
    ]
    if None not in path_lists:
        assert set.intersection(
            *(
                {path for path, weight in paths if weight >= overlap}
                for paths in path_lists
            )
        )


def test_shuffle_volume_grows_subquadratically_for_templated_pages():
    def count_shuffled_vectors(n_pages: int) -> int:
        rng = random.Random(n_pages)
        block_sizes = Counter()
        for _ in range(n_pages):
            features = [
                Feature(n_pages // 6, 6 * slot + rng.randrange(6), 14.0)
                for slot in range(10)
            ]
            block_sizes.update(
                path for path, _ in enumerate_prefix_paths(features, 97.0, n_pages, 256)
            )
        return sum(size * math.ceil(size / 256) for size in block_sizes.values())

    assert count_shuffled_vectors(32_000) < 40 * count_shuffled_vectors(2_000)


def test_overlap_upper_bound_is_valid_and_tight_for_short_texts():
    rng = np.random.default_rng(1)
    shingles = np.sort(rng.integers(0, 2**64, 400, np.uint64))
    weights = rng.uniform(1, 9, 400) * rng.choice(
        [0, 1, 1.7], (20, 400), p=[0.3, 0.68, 0.02]
    )
    bounds = overlap_upper_bounds(
        [Vector(row.sum(), shingles[row > 0], row[row > 0]) for row in weights]
    )
    overlaps = np.minimum(weights[:, None], weights).sum(axis=2)
    assert (overlaps <= bounds + 1e-9).all() and (bounds < 1.15 * overlaps).all()


def test_member_exceeding_path_limit_is_paired_with_entire_family(spark):
    def make_member(node: int, root: int, shingles: list[int]) -> tuple:
        weights = [200.0 - len(shingles), *[1.0] * len(shingles)]
        frequencies = [40, *[20] * len(shingles)]
        return (
            1,
            0,
            40,
            200.0,
            0.25,
            node,
            root,
            200.0,
            [-1, *shingles],
            weights,
            frequencies,
        )

    prepare_session(spark)
    rng = random.Random(1)
    roots = [node * (node % 2) for node in range(40)]
    node_shingles = [
        rng.sample(range(60), 30 if node < 20 else 2) for node in range(40)
    ]
    rows = build_candidate_blocks(
        spark.createDataFrame(
            list(map(make_member, range(40), roots, node_shingles)), MEMBERS_SCHEMA
        ),
        0.7,
        2,
    ).collect()
    build_rows = [row for row in rows if row.is_host]
    candidate_pairs = {
        (row.node, build_row.node)
        for row in rows
        if row.is_guest
        for build_row in build_rows
        if build_row.circle == row.circle
    }
    for i in range(40):
        for j in range(i):
            overlap = (
                200
                - max(len(node_shingles[i]), len(node_shingles[j]))
                + len({*node_shingles[i]} & {*node_shingles[j]})
            )
            assert overlap / (400 - overlap) > 0.7
            assert roots[i] == roots[j] or {(i, j), (j, i)} & candidate_pairs
    assert not any(row.is_guest for row in rows if row.root == 0)
