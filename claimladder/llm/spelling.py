"""Group rare spelling variants under a much more frequent word at edit distance 1.

A substitution changes a word's letter-count vector by an L1 distance of two, and a deletion by one. The vectors of
each word length are indexed in a k-d tree, which is queried with vectors of the same length and one letter longer.
The upper levels partition the vectors into cells that Spark distributes, and each task builds the tree for its own
cell. The difference between two neighbouring vectors identifies the letters to remove and add. Letter order is then
verified by applying that edit and looking up the result, which avoids comparing a word with every anagram of another.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.llm.documents import get_shuffle_partitions, text_or_empty
from claimladder.llm.kd_tree import KdTree
from claimladder.llm.tasks import list_array, prepare_session
from claimladder.llm.words import counts_to_bounds, segment_ids, concat_ranges
from claimladder.operators.joins import lookup_join
from claimladder.sources.scratch import materialized

LETTER_RUN = "[A-Za-zÀ-ÿ]+"

# Target sizes, in total letters, of one cell and of the sample used to choose cell boundaries.
CELL_LETTERS = 100_000
SAMPLE_LETTERS = 4_000_000

_SAMPLED_PER_CELL = 1_000
_CODE_BITS = 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = np.uint64(pow(_BASE, -1, 1 << 64))


class _CellTree(NamedTuple):
    """Upper levels of the k-d tree for one word length. Each leaf is a cell."""

    alphabet: np.ndarray
    tree: KdTree


def extract_words(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of Latin-1 letters, lowercasing A-Z. Null texts yield no rows."""
    tokens = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(text_or_empty(), F.lit(LETTER_RUN), 0)).alias(
            "word"
        ),
    )
    is_ascii = F.length("word") == F.octet_length("word")
    translated = F.translate(
        "word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    lowercased = (
        F.when(is_ascii, F.lower("word"))
        .when(F.col("word").rlike("[A-Z]"), translated)
        .otherwise(F.col("word"))
    )
    return tokens.withColumn("word", lowercased)


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_count_ratio: float = 5,
    cell_letters: int = CELL_LETTERS,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points that occurs in at least `min_count` rows.

    `n` counts those rows, including duplicates, and `n_near` counts the qualifying words at edit distance 1. The most
    frequent neighbour, with ties broken by code-point order, becomes the word's `form` if its count `form_n` is at
    least `min_count_ratio` times `n`; otherwise both are null. `root` is the canonical form at the end of the chain
    of forms, or the word itself if it has no form.

    Null and empty words and all other columns are ignored. Word length is unlimited, and empty input returns no rows.
    `cell_letters` controls task size and does not affect the result.
    """
    if min_count_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could run in a circle."
        )
    word_counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialized(word_counts.filter(F.col("n") >= min_count))
    symmetric_pairs = find_single_edit_pairs(words, cell_letters).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")).alias(
        "best"
    )
    neighbours = symmetric_pairs.groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_variant = F.col("best.other_n") >= F.col("n") * min_count_ratio
    word_forms = words.join(neighbours, "word", "left").select(
        "word",
        F.when(is_variant, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.other_n")).alias("form_n"),
    )
    word_forms = materialized(word_forms)
    with_roots = word_forms.join(_resolve_canonical_forms(word_forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(
    words: DataFrame, cell_letters: int = CELL_LETTERS
) -> DataFrame:
    """Return each pair of distinct, non-empty words at edit distance 1 once, as `word`, `n`, `other` and `other_n`."""
    prepare_session(words.sparkSession)
    letters = F.array_join(F.sort_array(F.split("word", "")), "").alias("letters")
    word_hash = F.arrow_udf(_hash_words, "long")("word").alias("hash")
    words = materialized(
        words.repartition(_choose_task_count(words), "word").select(
            "word", "n", letters, word_hash
        )
    )
    with_edits = lookup_join(
        words,
        _find_candidate_edits(words, cell_letters),
        ["letters"],
        ["word"],
        how="inner",
    )
    edited_hashes = with_edits.select("word", "edits").mapInArrow(
        _hash_edited_words, "hash long, outcome long, place int, letter string"
    )
    candidates = edited_hashes.join(
        words.selectExpr("hash AS outcome", "word AS other", "n AS other_n"), "outcome"
    )
    verified = candidates.join(words, "hash").filter(
        "overlay(word PLACING letter FROM place + 1 FOR 1) = other"
    )
    return (
        verified.select("hash", "word", "n", "other", "other_n").distinct().drop("hash")
    )


def _choose_task_count(words: DataFrame, n_cells: int = 0) -> int:
    return max(
        min(n_cells, get_shuffle_partitions(words)),
        words.sparkSession.sparkContext.defaultParallelism,
    )


def _resolve_canonical_forms(word_forms: DataFrame) -> DataFrame:
    """Resolve the root of each word that has a form by pointer jumping, doubling the distance on each pass."""
    links = word_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS has_moved"
    )
    while not links.filter("has_moved").isEmpty():
        next_hops = lookup_join(
            links, links.selectExpr("word AS root", "root AS next"), ["root"], ["word"]
        )
        links = materialized(
            next_hops.selectExpr(
                "word", "nvl(next, root) AS root", "next IS NOT NULL AS has_moved"
            )
        )
    return links.drop("has_moved")


def _find_candidate_edits(words: DataFrame, cell_letters: int) -> DataFrame:
    """Find the `edits` that transform each word's sorted `letters` into those of another word.

    Each edit packs the code points of the removed and added letters into one integer. The latter is 0 for a deletion.
    """
    vectors = materialized(
        words.select("letters")
        .distinct()
        .repartition(_choose_task_count(words), "letters")
    )
    n_letters = vectors.agg(F.sum(F.length("letters"))).first()[0] or 1
    cell_trees = words.sparkSession.sparkContext.broadcast(
        _fit_cells(vectors, n_letters, cell_letters)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _route_to_cells(batch["letters"], cell_trees.value)

    routed = vectors.mapInArrow(
        route_batches, "length long, cell long, letters string, is_home boolean"
    )
    by_cell = routed.repartition(
        _choose_task_count(words, n_letters // cell_letters), "length", "cell"
    ).groupBy("length", "cell")
    cell_edits = by_cell.applyInArrow(_search_cell, "letters string, edits array<long>")
    return cell_edits.groupBy("letters").agg(
        F.flatten(F.collect_list("edits")).alias("edits")
    )


def _fit_cells(
    vectors: DataFrame, n_letters: int, cell_letters: int
) -> dict[int, _CellTree]:
    """Fit cell boundaries on a sample of up to about `SAMPLE_LETTERS` letters. A length with no splits is one cell."""
    fraction = min(_SAMPLED_PER_CELL / cell_letters, SAMPLE_LETTERS / n_letters, 1)
    by_length: dict[int, list[str]] = {}
    for (letters,) in vectors.filter(
        F.pmod(F.xxhash64("letters"), F.lit(1 << 40)) < fraction * (1 << 40)
    ).collect():
        by_length.setdefault(len(letters), []).append(letters)
    cell_trees = {}
    for length, sample in by_length.items():
        codes, bounds = _to_code_points(sample)
        alphabet = np.unique(codes)
        leaf_size = math.ceil(cell_letters * fraction / length)
        cell_trees[length] = _CellTree(
            alphabet,
            KdTree(_count_letters(codes, bounds, alphabet), leaf_size, tiling=True),
        )
    return cell_trees


def _route_to_cells(
    letters: pa.Array, cell_trees: dict[int, _CellTree]
) -> Iterator[pa.RecordBatch]:
    """Route each vector to its own cell and to every cell within one substitution or deletion."""
    lengths = pc.utf8_length(letters).to_numpy()
    for query_length in np.unique(lengths).tolist():
        group = letters.filter(lengths == query_length)
        codes, bounds = _to_code_points(group.to_pylist())
        for length, n_added in [(query_length, 1), (query_length - 1, 0)]:
            rows = np.arange(len(group))
            leaves = np.zeros(len(group), np.int64)
            is_inside = np.ones(len(group), bool)
            if length in cell_trees:
                alphabet, tree = cell_trees[length]
                counts = _count_letters(codes, bounds, alphabet)
                rows, leaves = map(
                    np.concatenate, zip(*tree.leaves_near(counts, 1, n_added))
                )
                is_inside = (
                    (tree.low[leaves] <= counts[rows])
                    & (counts[rows] <= tree.high[leaves])
                ).all(axis=1)
            columns = [
                np.full(len(rows), length),
                leaves,
                group.take(rows),
                is_inside & (length == query_length),
            ]
            yield pa.record_batch(columns, ["length", "cell", "letters", "is_home"])


def _search_cell(visits: pa.Table) -> pa.Table:
    """Build a k-d tree from the cell's own vectors and query it with every vector routed to the cell."""
    codes, bounds = _to_code_points(visits["letters"].to_pylist())
    alphabet = np.unique(codes)
    counts = _count_letters(codes, bounds, alphabet)
    cell_vectors = counts[visits["is_home"].to_numpy()]
    rows = [np.zeros(0, np.int64)]
    edits = [np.zeros(0, np.int64)]
    if len(cell_vectors):
        tree = KdTree(cell_vectors)
        length = visits["length"][0].as_py()
        for query_length, n_added in [(length, 1), (length + 1, 0)]:
            query_rows = np.flatnonzero(np.diff(bounds) == query_length)
            for query_idx, leaves in tree.leaves_near(counts[query_rows], 1, n_added):
                deltas = counts[query_rows[query_idx]] - tree.low[leaves]
                removed = alphabet[deltas.argmax(axis=1)]
                added = alphabet[deltas.argmin(axis=1)] * n_added
                # Substitutions are found in both directions, so keep only one. This also drops self-matches.
                rows.append(query_rows[query_idx[removed > added]])
                edits.append((removed << _CODE_BITS | added)[removed > added])
    rows = np.concatenate(rows)
    edits = np.concatenate(edits)
    matched_rows, n_edits = np.unique(rows, return_counts=True)
    edit_lists = list_array(counts_to_bounds(n_edits), edits[np.argsort(rows)])
    return pa.table(
        [visits["letters"].take(matched_rows), edit_lists], ["letters", "edits"]
    )


def _hash_edited_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each edit at every position of its removed letter, updating only the hash to avoid copying long words."""
    for batch in batches:
        codes, bounds = _to_code_points(batch["word"].to_pylist())
        powers, prefix_sums = _polynomial_prefix_hashes(codes, bounds)
        letter_keys = segment_ids(bounds).astype(np.int64) << _CODE_BITS | codes
        order = np.argsort(letter_keys)
        edits = batch["edits"].flatten().to_numpy()
        rows = pc.list_parent_indices(batch["edits"]).to_numpy()
        search_keys = rows << _CODE_BITS | edits >> _CODE_BITS
        low, high = (
            np.searchsorted(letter_keys[order], search_keys, side)
            for side in ("left", "right")
        )
        pos = order[concat_ranges(low, high - low)]
        rows = np.repeat(rows, high - low)
        added = np.repeat(edits % (1 << _CODE_BITS), high - low)
        # Deleting any letter from a run of identical letters gives the same word, so keep only the first.
        is_distinct = (
            (added > 0) | (pos == bounds[rows]) | (codes[pos] != codes[pos - 1])
        )
        pos = pos[is_distinct]
        rows = rows[is_distinct]
        added = added[is_distinct]
        prefix = prefix_sums[pos] - prefix_sums[bounds[rows]]
        suffix = prefix_sums[bounds[rows + 1]] - prefix_sums[pos + 1]
        edited_hashes = prefix + np.where(
            added > 0,
            added.astype(np.uint64) * powers[pos] + suffix,
            suffix * _INVERSE_BASE,
        )
        added_codes, code_idx = np.unique(added, return_inverse=True)
        letters = pa.array(
            [chr(code) if code else "" for code in added_codes], pa.string()
        ).take(code_idx)
        hashes = np.diff(prefix_sums[bounds])[rows].view(np.int64)
        offsets = (pos - bounds[rows]).astype(np.int32)
        yield pa.record_batch(
            [hashes, edited_hashes.view(np.int64), offsets, letters],
            ["hash", "outcome", "place", "letter"],
        )


def _hash_words(words: pa.Array) -> pa.Array:
    codes, bounds = _to_code_points(words.to_pylist())
    return pa.array(
        np.diff(_polynomial_prefix_hashes(codes, bounds)[1][bounds]).view(np.int64)
    )


def _polynomial_prefix_hashes(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's positional weight within its word, and prefix sums of the weighted codes of all words."""
    lengths = np.diff(bounds)
    powers = np.cumprod(np.full(lengths.max(initial=0), _BASE, np.uint64))[
        concat_ranges(0 * lengths, lengths)
    ]
    return powers, np.r_[np.uint64(0), np.cumsum(codes.astype(np.uint64) * powers)]


def _to_code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    return codes, counts_to_bounds(np.fromiter(map(len, words), np.int64, len(words)))


def _count_letters(
    codes: np.ndarray, bounds: np.ndarray, alphabet: np.ndarray
) -> np.ndarray:
    """Return each word's letter counts over `alphabet`, in a dtype wide enough for the sums computed in a search."""
    in_alphabet = np.isin(codes, alphabet)
    shape = (len(bounds) - 1, len(alphabet))
    flat_idx = segment_ids(bounds)[in_alphabet].astype(np.int64) * len(
        alphabet
    ) + np.searchsorted(alphabet, codes[in_alphabet])
    dtype = np.min_scalar_type(-2 * (int(np.diff(bounds).max()) + 2))
    return (
        np.bincount(flat_idx, minlength=math.prod(shape)).reshape(shape).astype(dtype)
    )
