import random
from collections import Counter

import numpy as np
import pytest

from claimladder.llm import components
from claimladder.llm.components import connected_components
from claimladder.llm.near_duplicates import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from claimladder.llm.weighted_minhash import Vector, consistent_samples
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    apply_random_edits,
    create_df,
    build_edge_case_documents,
    generate_text,
    generate_templated_pages,
    with_conflicting_columns,
)


def expected(docs) -> Counter:
    groups = find_near_duplicate_groups(docs)
    min_ids = {
        group: min(
            doc_id for (doc_id, _), doc_group in zip(docs, groups) if doc_group == group
        )
        for group in set(groups)
    }
    return Counter(
        (doc_id, min_ids[group], doc_id == min_ids[group])
        for (doc_id, _), group in zip(docs, groups)
    )


@pytest.mark.parametrize("size, spread", [(3, 1.0), (60, 0.2), (60, 1.5), (3000, 0.7)])
def test_minhash_collision_rate_estimates_weighted_jaccard(size, spread):
    rng, errors = np.random.default_rng(size), []
    for _ in range(40):
        shingles = np.sort(rng.integers(0, 2**64, size, np.uint64))
        left, right = np.exp(rng.normal(1, spread, (2, size)))
        similarity = Vector(left.sum(), shingles, left).similarity(
            Vector(right.sum(), shingles, right)
        )
        assert similarity == pytest.approx(
            np.minimum(left, right).sum() / np.maximum(left, right).sum()
        )
        collisions = consistent_samples(shingles, left, 120) == consistent_samples(
            shingles, right, 120
        )
        errors.append(collisions.mean() - similarity)
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.065


@pytest.mark.parametrize("links_at_once", [2, components.LINKS_AT_ONCE])
def test_connected_components_of_path_and_star_graphs(
    large_spark, monkeypatch, links_at_once
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", links_at_once)
    path = random.Random(1).sample(range(1, 40), 39)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 500)),
        (7000, 7000),
        (900, 901),
        (901, 900),
    ]
    roots = dict(
        connected_components(
            large_spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(2, 40), 1),
        **dict.fromkeys(range(101, 500), 100),
        901: 900,
    }


def test_matches_brute_force_on_duplicates_edit_chains_and_partial_overlaps(spark):
    texts = [generate_text(seed, 200) for seed in range(60)]
    texts += [
        texts[0],
        texts[1].upper().replace("É", "é").replace("Ç", "ç"),
        texts[2][:-40],
    ]
    texts += [apply_random_edits(texts[seed], seed, seed % 9) for seed in range(3, 40)]
    texts += [
        f"{generate_text(1000, 90)} {generate_text(seed, 90)}"
        for seed in range(100, 110)
    ]
    for seed in range(8):
        texts.append(apply_random_edits(texts[-1] if seed else texts[50], seed, 3))
    docs = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    result = find_near_duplicate_classes(create_df(spark, docs)).collect()
    assert to_multiset(result, "doc_id", "class_id", "kept") == expected(docs)
    assert 25 < sum(not row.kept for row in result) < 45


def test_tiling_large_group_preserves_connectivity(large_spark):
    base_text = generate_text(1, 300)
    lightly_edited = [
        apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(70)
    ]
    heavily_edited = [
        apply_random_edits(base_text, 100 + seed, 5 + seed % 4) for seed in range(25)
    ]
    texts = (
        [base_text] * 100
        + lightly_edited
        + heavily_edited
        + [
            apply_random_edits(text, 200 + seed, 1)
            for seed, text in enumerate(heavily_edited)
        ]
    )
    texts += [
        base_text[: len(base_text) * percent // 100] for percent in range(64, 84, 4)
    ]
    texts += [generate_text(seed, 40) for seed in range(2, 150)]
    docs = list(zip(random.Random(2).sample(range(1000), len(texts)), texts))
    settings = NearDedupSettings(tile_nodes=8, block_bytes=30_000)
    result = find_near_duplicate_classes(
        create_df(large_spark, docs), settings
    ).collect()
    assert to_multiset(result, "doc_id", "class_id", "kept") == expected(docs)


def test_finds_near_duplicates_in_both_large_groups_and_pairs(spark):
    group_text = generate_text(1, 200)
    pair_text = generate_text(2, 200)
    texts = [
        group_text,
        *(apply_random_edits(group_text, seed, 4) for seed in range(59)),
        pair_text,
        apply_random_edits(pair_text, 0, 4),
    ]
    texts += [generate_text(seed, 12) for seed in range(10, 8000)]
    result = find_near_duplicate_classes(
        create_df(spark, list(enumerate(texts)))
    ).collect()
    assert [row.class_id for row in sorted(result)] == [
        *[0] * 60,
        60,
        60,
        *range(62, len(texts)),
    ]


def test_matches_brute_force_on_templated_pages(spark):
    pages = generate_templated_pages(450, n_values=4)
    pages += [
        apply_random_edits(page, seed, 2) for seed, page in enumerate(pages[:20])
    ] + [page[:-200] for page in pages[20:30]]
    docs = list(enumerate(pages))
    result = find_near_duplicate_classes(
        create_df(spark, docs), NearDedupSettings(n_bands=40, tile_nodes=24)
    ).collect()
    assert to_multiset(result, "doc_id", "class_id", "kept") == expected(docs)
    assert 50 < sum(row.kept for row in result) < 300


def test_handles_identical_rows_spanning_many_blocks(spark):
    docs = [(7, generate_text(7, 200))] * 100 + [
        (3, generate_text(7, 200) + " more"),
        *((n, generate_text(n, 50)) for n in range(10, 200)),
    ]
    result = find_near_duplicate_classes(
        create_df(spark, docs), NearDedupSettings(block_bytes=20_000)
    ).collect()
    assert to_multiset(result, "doc_id", "class_id", "kept") == expected(docs)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = build_edge_case_documents() + [
        (21, apply_random_edits(generate_text(7, 60_000), 1, 100)),
        (22, "one!"),
        (23, "!?"),
    ]
    input_df = with_conflicting_columns(create_df(spark, docs))
    result = drop_near_duplicates(input_df)
    retained_rows = result.collect()
    assert result.columns == input_df.columns
    assert len(retained_rows) == len(set(find_near_duplicate_groups(docs)))
    assert Counter(row.doc_id for row in retained_rows) == Counter(
        [1, -5, 3, 3, None, 2**62, 10, *range(12, 21), 23]
    )
    assert_columns_preserved(retained_rows)


def test_assigns_class_id_to_every_edge_case_row(spark):
    docs = build_edge_case_documents()
    groups = find_near_duplicate_groups(docs)
    ids_by_group = {
        group: {doc[0] for doc, doc_group in zip(docs, groups) if doc_group == group}
        - {None}
        for group in groups
    }
    class_ids = [min(ids_by_group[group], default=None) for group in groups]
    result = find_near_duplicate_classes(
        with_conflicting_columns(create_df(spark, docs))
    )
    expected_rows = [
        (doc_id, class_id, doc_id == class_id)
        for (doc_id, _), class_id in zip(docs, class_ids)
    ]
    assert to_multiset(result.collect(), *result.columns) == Counter(expected_rows)


def test_handles_empty_input(spark):
    assert find_near_duplicate_classes(create_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
