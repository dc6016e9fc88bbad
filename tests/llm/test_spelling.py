"""Test spelling variant grouping against a brute-force all-pairs comparison. All words are synthetic."""

import random
from itertools import permutations

import numpy as np
import pytest

from claimladder.llm.kd_tree import KdTree
from claimladder.llm.spelling import group_variants, extract_words
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_df, with_conflicting_columns


def one_edit_apart(word: str, other: str) -> bool:
    word, other = sorted([word, other], key=len)
    prefix_length = next(
        (i for i, (left, right) in enumerate(zip(word, other)) if left != right),
        len(word),
    )
    return (
        word != other
        and word[prefix_length + (len(word) == len(other)) :]
        == other[prefix_length + 1 :]
    )


def expected(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in most_frequent.items()
        if counts[other] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def create_occurrences_df(spark, counts: dict):
    return spark.createDataFrame(counts.items(), "word string, n int").selectExpr(
        "word", "explode(sequence(1, n))"
    )


@pytest.mark.parametrize("surplus, lack", [(0, 0), (1, 0), (1, 1)])
def test_range_search_matches_linear_scan(surplus, lack):
    rng = np.random.default_rng(1)
    points = np.unique(rng.integers(0, 3, (400, 6), np.int8), axis=0)
    queries = rng.integers(0, 4, (90, 6), np.int8)
    tree = KdTree(points)
    diffs = queries[:, None] - points
    query_indices, leaves = map(
        np.concatenate, zip(*tree.leaves_near(queries, surplus, lack))
    )
    in_range = (diffs.clip(0).sum(axis=2) <= surplus) & (
        (-diffs).clip(0).sum(axis=2) <= lack
    )
    assert sorted(zip(query_indices, tree.order[tree.first[leaves]])) == sorted(
        zip(*np.nonzero(in_range))
    )


def test_tiling_tree_maps_each_vector_to_exactly_one_leaf():
    rng = np.random.default_rng(2)
    tree = KdTree(rng.integers(1, 4, (200, 5), np.int8), leaf_size=10, tiling=True)
    query_indices, leaves = map(
        np.concatenate,
        zip(*tree.leaves_near(rng.integers(0, 6, (500, 5), np.int8), 0, 0)),
    )
    assert sorted(query_indices) == list(range(500)) and len(set(leaves)) > 20


def test_groups_dense_vocabulary_across_cells_with_shuffle_joins(large_spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcéÉ𝔘", k=rng.randint(1, 6))) for _ in range(1500)}
    counts = {word: rng.choice([1, 1, 2, 5, 5, 26, 130]) for word in sorted(words)}
    result = group_variants(
        create_occurrences_df(large_spark, counts),
        min_length=1,
        min_count=1,
        cell_letters=60,
    )
    assert_same_rows(result, expected(counts))


def test_handles_thresholds_ties_chains_and_anagram_skew(spark):
    chain = {
        "abcdef": 5,
        "abcdefg": 25,
        "abcdefgh": 125,
        "xbcdefgh": 625,
        "xbcdefg": 124,
        "xbcdefghh": 3125,
    }
    tied = {"tttttt": 5, "ttttté": 25, "tttttz": 25}
    counts = (
        {"".join(letters): 5 for letters in permutations("mnopqr")}
        | chain
        | tied
        | {"mnopqq": 40}
    )
    result = group_variants(
        create_occurrences_df(
            spark, counts | {"abcde": 900, "abcdeg": 4, None: 9, "": 9}
        )
    ).collect()
    assert_same_rows(result, expected(counts))
    assert {
        row.word: (row.form, row.root)
        for row in result
        if row.word in ("abcdef", "tttttt")
    } == {
        "abcdef": ("abcdefg", "xbcdefghh"),
        "tttttt": ("tttttz", "tttttz"),
    }


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "ab" * 100_000
    texts = [
        None,
        "",
        "12 ?",
        "ÉCOLES×2 Écoles×_KELVINK",
        f"{long_word} {long_word[:77_777]}{long_word[77_778:]}",
    ]
    docs = create_df(
        spark, [(doc_id, text) for doc_id in (None, 1, 1, 2, 3) for text in texts]
    )
    counts = {
        "Écoles×": 10,
        "kelvin": 5,
        long_word: 5,
        long_word[:77_777] + long_word[77_778:]: 5,
    }
    words_df = with_conflicting_columns(
        extract_words(with_conflicting_columns(docs).selectExpr("*", "1 AS word"))
    )
    assert_same_rows(
        group_variants(words_df.selectExpr("*", "0 AS n", "0 AS letters")),
        expected(counts),
    )


def test_handles_empty_input(spark):
    assert group_variants(extract_words(create_df(spark, []))).collect() == []
