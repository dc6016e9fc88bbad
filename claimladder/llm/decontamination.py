"""Find and remove training documents contaminated with benchmark text.

Each task builds suffix arrays over its own documents, one shard at a time, and binary-searches them for every suffix
of every benchmark item. Each contaminated document is reported with its longest verbatim match and that match's offset
on both sides. The corpus is read once and never shuffled, and words are compared exactly. Each shard's suffix array is
built once, and the stored benchmark portions are streamed against it. A prefilter looks up the first few words of
every suffix; the full search runs only on items that could still match a whole window.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimladder.llm.documents import unused_column_name, text_or_empty, expand_struct
from claimladder.llm.portions import PORTION_BYTES, Portion, StoredBenchmark
from claimladder.llm.suffix_array import SuffixSearch, SuffixArray, suffix_lengths
from claimladder.llm.tasks import (
    slice_by_bytes,
    list_array,
    make_text_udf,
    struct_array,
)
from claimladder.llm.words import (
    NumberedWords,
    Words,
    counts_to_bounds,
    interval_mask,
    segment_ids,
    concat_ranges,
)

WINDOW = 10
SHARD_BYTES = 4 << 20

_MATCH = pa.struct(
    {
        "length": pa.int64(),
        "doc_start": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
_LIST_ELEMENT_TYPES = {
    "hit_words": pa.int32(),
    "item_ids": pa.string(),
    "matches": _MATCH,
}
_HITS_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>,"
    " matches array<struct<length: long, doc_start: long, item_id: string, item_start: long>>"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id string, length long, item_start long, doc_id long, doc_start long"
)


class _Occurrences(NamedTuple):
    """Occurrences of benchmark windows in a shard: the row index, starting word offset and word count of each."""

    rows: np.ndarray
    starts: np.ndarray
    widths: np.ndarray


class _ListEntries(NamedTuple):
    """Flattened values of a list column, with the row index of each value."""

    rows: np.ndarray
    values: pa.Array


def _find_hits(
    benchmark: StoredBenchmark, window: int, texts: pa.Array
) -> pa.StructArray:
    index = SuffixArray(Words.normalised(texts))
    results = [
        [
            _ListEntries(np.zeros(0, np.int64), pa.array([], dtype))
            for dtype in _LIST_ELEMENT_TYPES.values()
        ]
    ]
    for portion in benchmark:
        if len(candidates := _find_candidate_items(index, portion.words, window)):
            results.append(_match_items(index, texts, portion.take(candidates), window))
    list_columns = {}
    for name, chunks in zip(_LIST_ELEMENT_TYPES, zip(*results)):
        rows = np.concatenate([chunk.rows for chunk in chunks])
        values = pa.concat_arrays([chunk.values for chunk in chunks]).take(
            np.argsort(rows, kind="stable")
        )
        list_columns[name] = list_array(
            counts_to_bounds(np.bincount(rows, minlength=len(texts))), values
        )
    return struct_array(n_words=np.diff(index.bounds) - 1, **list_columns)


def _find_candidate_items(
    index: SuffixArray, items: NumberedWords, window: int
) -> np.ndarray:
    """Return the indices of items with a window whose short n-grams all occur in the shard. Only these can match."""
    ngram_size = min(index.head_words, window)
    remaining = suffix_lengths(items.bounds)
    hits = np.flatnonzero(index.holds(items, np.minimum(remaining, ngram_size)))
    item_idx = np.searchsorted(items.bounds, hits, "right") - 1
    min_lengths = np.minimum(np.diff(items.bounds), window)[item_idx]
    lookahead = np.maximum(min_lengths - ngram_size, 0)
    is_contiguous = (
        np.r_[hits, -1].take(np.arange(len(hits)) + lookahead, mode="clip")
        == hits + lookahead
    )
    return np.unique(item_idx[is_contiguous & (remaining[hits] >= min_lengths)])


def _match_items(
    index: SuffixArray, texts: pa.Array, portion: Portion, window: int
) -> list[_ListEntries]:
    """Return a shard's matched word positions, matched item IDs and longest matches for one benchmark portion."""
    items = portion.words
    search = SuffixSearch(index, items)
    item_idx = segment_ids(items.bounds)
    longest = search.longest(np.arange(len(items)), search.remaining)
    min_lengths = np.minimum(np.diff(items.bounds), window)[item_idx]
    suffixes = np.flatnonzero(longest.length >= min_lengths)
    windows = search.longest(suffixes, min_lengths[suffixes])

    # Identical windows share a suffix array range. Deduplicating them keeps the work linear when both sides repeat.
    unique_windows, window_idx = np.unique(
        np.column_stack(windows), axis=0, return_inverse=True
    )
    length, low, high = unique_windows.T
    positions = index.order[concat_ranges(low, high - low)]
    position_windows = segment_ids(counts_to_bounds(high - low))
    hit_positions = np.flatnonzero(
        interval_mask(positions, positions + length[position_windows], index.bounds[-1])
    )
    hit_rows = segment_ids(np.searchsorted(hit_positions, index.bounds))

    item_bounds, window_items = _group_distinct_values(
        window_idx, item_idx[suffixes], len(unique_windows)
    )
    doc_rows = np.searchsorted(index.bounds, positions, "right") - 1
    window_bounds, row_windows = _group_distinct_values(
        doc_rows, position_windows, len(texts)
    )
    row_items = [window_items[:0]] * len(texts)
    for row in np.flatnonzero(np.diff(window_bounds)):
        idx = row_windows[window_bounds[row] : window_bounds[row + 1]]
        row_items[row] = np.unique(
            window_items[
                concat_ranges(item_bounds[idx], item_bounds[idx + 1] - item_bounds[idx])
            ]
        )
    item_rows = segment_ids(
        counts_to_bounds([len(matched_items) for matched_items in row_items])
    )
    occurrences = _Occurrences(
        doc_rows, positions - index.bounds[doc_rows], length[position_windows]
    )
    return [
        _ListEntries(
            hit_rows, pa.array(hit_positions - index.bounds[hit_rows], pa.int32())
        ),
        _ListEntries(item_rows, portion.item_ids.take(np.concatenate(row_items))),
        _find_longest_by_text(
            texts, occurrences, portion.take(np.unique(window_items)), window
        ),
    ]


def _find_longest_by_text(
    texts: pa.Array, occurrences: _Occurrences, items: Portion, window: int
) -> _ListEntries:
    """Return the longest match for each text that has one.

    Each occurrence is extended with a single search over all matched items, regardless of how many share its window.
    """
    rows, starts, widths = occurrences
    if not len(rows):
        return _ListEntries(rows, pa.array([], _MATCH))
    doc_rows, doc_idx = np.unique(rows, return_inverse=True)
    index = SuffixArray(items.words)
    words = Words.normalised(texts.take(doc_rows))
    search = SuffixSearch(index, words)
    suffixes = words.bounds[doc_idx] + starts
    longest = search.longest(
        suffixes, np.where(widths < window, widths, search.remaining[suffixes])
    )
    item_ids = items.item_ids.to_numpy(zero_copy_only=False)
    min_lengths = np.minimum(np.diff(index.bounds) - 1, window)
    ranked = np.lexsort((starts, -longest.length, rows))
    matches = []
    for best in ranked[np.searchsorted(rows[ranked], doc_rows)]:
        positions = index.order[longest.low[best] : longest.high[best]]
        item_idx = np.searchsorted(index.bounds, positions, "right") - 1
        is_long_enough = min_lengths[item_idx] <= longest.length[best]
        source = min(
            zip(
                item_ids[item_idx[is_long_enough]],
                (positions - index.bounds[item_idx])[is_long_enough],
            )
        )
        matches.append((longest.length[best], starts[best], *source))
    return _ListEntries(doc_rows, pa.array(matches, _MATCH))


def _group_distinct_values(
    groups: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each group, and return the group bounds and the values concatenated in group order."""
    pairs = np.unique(groups.astype(np.int64) << 32 | values)
    return np.searchsorted(pairs >> 32, np.arange(n_groups + 1)), pairs & 0xFFFFFFFF


def _with_hits(
    docs: DataFrame,
    hits_col: str,
    benchmark: DataFrame,
    window: int,
    portion_bytes: int,
) -> DataFrame:
    """Add a struct column of hits from all portions. A word position or item ID appears once per matching portion."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    find_hits = partial(_find_hits, StoredBenchmark(benchmark, portion_bytes), window)
    return docs.withColumn(
        hits_col, make_text_udf(docs.sparkSession, find_hits, _HITS_SCHEMA, SHARD_BYTES)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    portion_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Add `n_words`, `hit_words` (zero-based positions), the matched `item_ids`, `contaminated` and `longest_match`.

    `benchmark` has `item_id` and `text` columns. A word is a hit if it is part of a match of `window` consecutive
    words of an item, or of an entire shorter item. Item IDs are returned as strings, deduplicated and sorted.

    `longest_match` is null for a clean document. Otherwise it holds the longest match's `length` in words and its
    `doc_start`, `item_id` and `item_start`; ties are broken by these three fields, ascending and in that order.

    Null and empty texts on either side have no words and match nothing; texts are never truncated. Rows are evaluated
    independently, so document IDs may be null or duplicated. Items that share an ID count once, and a null item ID
    is treated as an empty string. An empty corpus gives an empty result, and an empty benchmark flags nothing. Other
    columns pass through unchanged, including nulls, unless a result column has the same name.
    """
    hits_col = unused_column_name(docs, "hits")

    def deduplicate_and_sort(field: str) -> Column:
        return F.sort_array(F.array_distinct(F.col(hits_col)[field])).alias(field)

    def add_sort_key(match: Column) -> Column:
        return F.struct((-match["length"]).alias("shortness"), match.alias("match"))

    result = F.struct(
        F.col(hits_col)["n_words"].alias("n_words"),
        deduplicate_and_sort("hit_words"),
        deduplicate_and_sort("item_ids"),
        (F.size(F.col(hits_col)["hit_words"]) > 0).alias("contaminated"),
        F.array_min(F.transform(F.col(hits_col)["matches"], add_sort_key))[
            "match"
        ].alias("longest_match"),
    )
    return expand_struct(
        _with_hits(docs, hits_col, benchmark, window, portion_bytes), result
    ).drop(hits_col)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    portion_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    hits_col = unused_column_name(docs, "hits")
    docs_with_hits = _with_hits(docs, hits_col, benchmark, window, portion_bytes)
    return docs_with_hits.filter(F.size(F.col(hits_col)["hit_words"]) == 0).drop(
        hits_col
    )


def _find_longest_by_item(
    index: SuffixArray, doc_ids: pa.Array, portion: Portion
) -> pa.RecordBatch:
    items = portion.words
    item_idx = segment_ids(items.bounds)
    search = SuffixSearch(index, items)
    longest = search.longest(np.arange(len(items)), search.remaining)
    best = np.lexsort((-longest.length, item_idx))[np.unique(items.bounds)[:-1]]
    best = best[longest.length[best] > 0]
    positions = np.array(
        [index.order[longest.low[idx] : longest.high[idx]].min() for idx in best],
        np.int64,
    )
    doc_rows = np.searchsorted(index.bounds, positions, "right") - 1
    return pa.record_batch(
        {
            "item_id": portion.item_ids.take(item_idx[best]),
            "length": longest.length[best],
            "item_start": best - items.bounds[item_idx[best]],
            "doc_id": doc_ids.take(doc_rows),
            "doc_start": positions - index.bounds[doc_rows],
        }
    )


def _find_longest_in_shards(
    benchmark: StoredBenchmark, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SHARD_BYTES):
            shard = batch[row_slice].sort_by("doc_id", null_placement="at_start")
            index = SuffixArray(Words.normalised(shard["text"]))
            yield from (
                _find_longest_by_item(index, shard["doc_id"], portion)
                for portion in benchmark
            )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, portion_bytes: int = PORTION_BYTES
) -> DataFrame:
    """Return the `length` in words and start offsets of each item's longest verbatim match, with no minimum length.

    The result has one row per item ID that shares a word with the corpus. Ties are broken by the smallest
    `item_start`, then `doc_id` (nulls first), then `doc_start`. Nulls, empty texts and duplicate IDs are handled as
    in `flag_contamination`.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    matches = texts.mapInArrow(
        partial(_find_longest_in_shards, StoredBenchmark(benchmark, portion_bytes)),
        _LONGEST_MATCH_SCHEMA,
    )
    best_match = F.min(
        F.struct(
            (-F.col("length")).alias("shortness"), "item_start", "doc_id", "doc_start"
        )
    )
    return (
        matches.groupBy("item_id")
        .agg(F.max("length").alias("length"), best_match.alias("best"))
        .select("item_id", "length", "best.item_start", "best.doc_id", "best.doc_start")
    )
