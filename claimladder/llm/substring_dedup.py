"""Remove substrings that already occur in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping anchors of half a window, so any duplicate of a full window contains an
anchor from its first occurrence. The anchors are indexed, and every word n-gram of that length probes the index.

Hits are extended in two steps. First, the windows around each hit are grouped by hash and reduced to the document
and offset of their first occurrence, so the cost is linear rather than quadratic in the number of documents sharing
a passage. The source document is then sent to the block containing the hit, and the two texts are compared word by
word in both directions to find the maximal exact match. Only matches verified by this comparison are removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimladder.llm.blocks import DocumentBlocks
from claimladder.llm.documents import (
    unused_column_name,
    refresh_char_count,
    expand_struct,
)
from claimladder.llm.tasks import binary_array, list_array, struct_array
from claimladder.llm.words import (
    Words,
    counts_to_bounds,
    interval_mask,
    mix64,
    segment_ids,
    segment_sums,
    window_hashes,
    window_starts,
)
from claimladder.operators.joins import lookup_join, prune_lookup, bloom_prefilter
from claimladder.sources.scratch import materialized, shuffles_released

WINDOW = 13

_NO_ID = np.iinfo(np.int64).max
_LOCATION_DTYPE = np.dtype([("id", np.int64), ("offset", np.uint32)])
_SEEDS_SCHEMA = "block int, source_id long, seeds array<struct<start: long, end: long, source_start: long>>"
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, end: long, source_id: long, source_start: long>>"
)


class _Probes:
    """The distinct anchor-length word n-grams in a block of documents."""

    def __init__(self, block: pa.Table, window: int):
        self.window = window
        self.width = (window + 1) // 2
        self.words = Words.spaced(block["text"])
        self.ids = block["doc_id"].fill_null(_NO_ID).to_numpy()
        self.rows = segment_ids(self.words.bounds)
        self.starts = window_starts(self.words.bounds, self.width)
        hashes = window_hashes(self.words.hashes, self.width)[self.starts]
        self.keys, self.key_at = np.unique(hashes, return_inverse=True)

    def entries(self) -> tuple[np.ndarray, ...]:
        """Return each key with flags for whether it is an anchor and occurs in multiple documents of this block."""
        rows = self.rows[self.starts]
        is_anchor, is_shared = np.zeros((2, len(self.keys)), bool)
        is_anchor[
            self.key_at[(self.starts - self.words.bounds[rows]) % self.width == 0]
        ] = True
        row_by_key = np.empty(len(self.keys), rows.dtype)
        row_by_key[self.key_at] = rows
        is_shared[self.key_at[row_by_key[self.key_at] != rows]] = True
        return self.keys, self.keys, is_anchor, is_shared


class _Extensions:
    """The distinct windows in a block that contain a hit. `first` holds the earliest location of each in the block."""

    def __init__(self, probes: _Probes, hits: pa.Buffer):
        words, window = probes.words, probes.window
        hit_starts = probes.starts[np.frombuffer(hits, bool)[probes.key_at]]
        contains_hit = interval_mask(
            np.maximum(hit_starts - window + probes.width, 0),
            hit_starts + 1,
            len(words),
        )
        starts = window_starts(words.bounds, window)
        self.starts = starts[contains_hit[starts]]
        self.keys, self.key_at = np.unique(
            window_hashes(words.hashes, window)[self.starts], return_inverse=True
        )
        self.checks = np.empty_like(self.keys)
        self.checks[self.key_at] = window_hashes(mix64(words.hashes), window)[
            self.starts
        ]
        self.rows = probes.rows[self.starts]
        self.ids = probes.ids[self.rows]
        offsets = (self.starts - words.bounds[self.rows]).astype(np.uint32)
        self.first = _earliest_location_by_group(
            self.key_at, len(self.keys), self.ids, offsets
        )

    def entries(self) -> tuple[np.ndarray, ...]:
        return self.keys, self.checks, self.first["id"], self.first["offset"]


def _earliest_location_by_group(
    groups: np.ndarray, n_groups: int, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each group's minimum id and the minimum offset for that id."""
    min_ids = np.full(n_groups, _NO_ID)
    min_offsets = np.full(n_groups, np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(min_ids, groups, ids)
    is_min_id = ids == min_ids[groups]
    np.minimum.at(min_offsets, groups[is_min_id], offsets[is_min_id])
    locations = np.empty(n_groups, _LOCATION_DTYPE)
    locations["id"], locations["offset"] = min_ids, min_offsets
    return locations


def _probe_anchors(
    keys: np.ndarray, is_anchor: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Flag keys that match an anchor and occur in at least two documents.

    Short hashes are sufficient because the extension step filters out false positives.
    """
    anchors = pa.array(np.unique(keys[is_anchor]))
    anchor_idx = (
        pc.index_in(pa.array(keys), value_set=anchors)
        .fill_null(len(anchors))
        .to_numpy()
    )
    is_hit = np.bincount(anchor_idx, 1.0 + is_shared, len(anchors) + 1) > 1
    is_hit[-1] = False
    return is_hit[anchor_idx]


def _find_first_occurrences(
    checks: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the location of each window's first occurrence in the corpus.

    A block that already contains the first occurrence gets the `_NO_ID` sentinel, which compresses well.
    """
    unique_hashes, groups = np.unique(checks, return_inverse=True)
    locations = _earliest_location_by_group(groups, len(unique_hashes), ids, offsets)[
        groups
    ]
    locations[(locations["id"] == ids) & (locations["offset"] == offsets)] = (_NO_ID, 0)
    return locations


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that word positions are deterministic each time it is assembled."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_seeds(
    window: int, block: pa.Table, hits: pa.Buffer, first_places: pa.Buffer
) -> pa.Table:
    """Return, for each source document, the block's runs of consecutive windows that first occur in that source."""
    extensions = _Extensions(_Probes(_sort_block(block), window), hits)
    global_first = np.frombuffer(first_places, _LOCATION_DTYPE)
    locations = np.where(global_first["id"] == _NO_ID, extensions.first, global_first)[
        extensions.key_at
    ]
    duplicates = np.flatnonzero(locations["id"] < extensions.ids)
    duplicates = duplicates[np.argsort(locations["id"][duplicates], kind="stable")]
    pos = extensions.starts[duplicates]
    sources = locations["id"][duplicates]
    offsets = locations["offset"][duplicates]
    is_run_start = np.ones(len(pos), bool)
    is_run_start[1:] = np.diff(
        [extensions.rows[duplicates], sources, pos - offsets, pos - np.arange(len(pos))]
    ).any(axis=0)
    run_starts = np.flatnonzero(is_run_start)
    source_ids, n_seeds = np.unique(sources[run_starts], return_counts=True)
    seeds = struct_array(
        start=pos[run_starts],
        end=np.maximum.reduceat(pos, run_starts) + window,
        source_start=offsets[run_starts],
    )
    block_ids = np.full(len(source_ids), block["block"][0].as_py())
    return pa.table(
        {
            "block": block_ids,
            "source_id": source_ids,
            "seeds": list_array(counts_to_bounds(n_seeds), seeds),
        }
    )


def _count_matching_words(
    words: pa.Array, other_words: pa.Array, from_the_end: bool = False
) -> int:
    """Return the common prefix or suffix length in words. A growing stride keeps the cost linear in that length."""
    limit, n_matched = min(len(words), len(other_words)), 0
    while stride := min(max(4 * n_matched, 64), limit - n_matched):
        left, right = (
            side[len(side) - n_matched - stride if from_the_end else n_matched :][
                :stride
            ]
            for side in (words, other_words)
        )
        mismatches = np.flatnonzero(
            pc.not_equal(left, right).to_numpy(zero_copy_only=False)
        )
        if len(mismatches):
            return n_matched + int(
                stride - 1 - mismatches[-1] if from_the_end else mismatches[0]
            )
        n_matched += stride
    return limit


def _extend_seeds(
    window: int, words: Words, sources: Iterator[pa.StructArray]
) -> Iterator[tuple[int, int, int, int]]:
    """Extend a block's seeds to maximal exact matches, skipping seeds covered by a match from the same source."""
    tokens = words.array()
    rows = segment_ids(words.bounds)
    for batch in sources:
        source_words = Words.spaced(batch.field("text"))
        texts = list_array(source_words.bounds, source_words.array())
        for source_id, text, seeds in zip(
            batch.field("source_id").to_pylist(), texts, batch.field("seeds")
        ):
            source_tokens, match_end = text.values, 0
            for pos, seed_end, offset in map(dict.values, seeds.as_py()):
                doc_start, doc_end = words.bounds[rows[pos] : rows[pos] + 2].tolist()
                while (
                    match_end < seed_end
                    and pos + window <= seed_end
                    and offset < len(source_tokens)
                ):
                    n_forward = _count_matching_words(
                        tokens[pos:doc_end], source_tokens[offset:]
                    )
                    if n_forward >= window:
                        n_backward = _count_matching_words(
                            tokens[doc_start:pos],
                            source_tokens[:offset],
                            from_the_end=True,
                        )
                        yield pos - n_backward, (
                            match_end := pos + n_forward
                        ), source_id, offset - n_backward
                    pos = pos + n_forward + 1
                    offset = offset + n_forward + 1


def _remove_repeats(
    window: int, block: pa.Table, sources: Iterator[pa.StructArray]
) -> pa.Table:
    block = _sort_block(block)
    words = Words.spaced(block["text"])
    repeats = np.unique(
        np.array(list(_extend_seeds(window, words, sources)), np.int64).reshape(-1, 4),
        axis=0,
    )
    starts, ends, source_ids, source_starts = repeats.T.copy()
    rows = segment_ids(words.bounds)[starts]
    span_bounds = np.searchsorted(rows, np.arange(len(block) + 1))
    doc_starts = words.bounds[rows]
    spans = struct_array(
        start=starts - doc_starts,
        end=ends - doc_starts,
        source_id=source_ids,
        source_start=source_starts,
    )

    # Spans may overlap, so trim each one to the part not covered by earlier spans.
    ends = np.maximum.accumulate(ends)
    starts = np.maximum(starts, np.r_[0, ends][:-1])
    byte_offsets = np.r_[words.starts, len(words.data)]
    text_ends = words.text_bounds[rows + 1]
    byte_starts = np.minimum(byte_offsets[starts], text_ends)
    byte_ends = np.minimum(byte_offsets[ends], text_ends)
    byte_bounds = np.r_[
        0, np.column_stack([byte_starts, byte_ends]).ravel(), len(words.data)
    ]
    keep_mask = np.repeat(
        np.arange(len(byte_bounds) - 1) % 2 == 0, np.diff(byte_bounds)
    )
    text_bounds = (
        words.text_bounds - counts_to_bounds(byte_ends - byte_starts)[span_bounds]
    )
    texts = binary_array(
        text_bounds, np.frombuffer(words.data, np.uint8)[keep_mask]
    ).view(pa.string())
    result = struct_array(
        text=pc.if_else(block["text"].is_valid().combine_chunks(), texts, None),
        n_words=np.diff(words.bounds),
        n_removed=segment_sums(ends - starts, span_bounds),
        repeats=list_array(span_bounds, spans),
    )
    return pa.table({"others": block["others"], "result": result})


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW, block_bytes: int | None = None
) -> DataFrame:
    """Remove duplicate substrings from `text`, adding `n_words` (original count), `n_removed` and `repeats` spans.

    Words are delimited by ASCII whitespace. A word and its trailing whitespace are removed if the word is part of
    `window` consecutive words that also occur in a document with a smaller id. Windows are matched against the
    original input, and repeats within a single document are kept. No documents are dropped. `n_chars` is updated.

    Spans use zero-based, end-exclusive word positions. Each is a maximal exact match with the earlier document
    `source_id`, starting at `source_start`. Spans may overlap, and their union covers all removed words.

    Null and empty texts have no words and are unchanged; long texts are never truncated. Rows with the same id are
    not deduplicated against each other, null ids sort last, and a non-integer id fails the job. Empty input returns
    an empty result. Other columns pass through, including nulls, unless a result column has the same name.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    input_df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), passthrough
    )
    blocks = DocumentBlocks(input_df, block_bytes)
    hits = blocks.look_up(
        lambda block: _Probes(block, window).entries(),
        [np.uint32, bool, bool],
        _probe_anchors,
    )
    first_occurrences = blocks.look_up(
        lambda block, block_hits: _Extensions(
            _Probes(block, window), block_hits
        ).entries(),
        [np.uint64, np.int64, np.uint32],
        _find_first_occurrences,
        [hits],
    )
    with shuffles_released(docs.sparkSession):
        seeds = materialized(
            blocks.map(
                partial(_find_seeds, window), _SEEDS_SCHEMA, [hits, first_occurrences]
            )
        )
    texts = prune_lookup(
        input_df.selectExpr("doc_id AS source_id", "text"), seeds, "source_id"
    )
    texts = bloom_prefilter(texts, seeds.select("source_id"), "source_id").distinct()
    sources = lookup_join(seeds, texts, ["source_id"], ["block"], "inner")
    block_sources = sources.select(
        "block", F.struct("source_id", "text", "seeds").alias("visitor")
    )
    schema = StructType([input_df.schema["others"]]).add(
        "result", StructType.fromDDL(_RESULT_SCHEMA)
    )
    result_col = unused_column_name(docs, "result")
    deduplicated = blocks.receive(
        block_sources, partial(_remove_repeats, window), schema
    )
    deduplicated = deduplicated.select("others.*", F.col("result").alias(result_col))
    return refresh_char_count(
        expand_struct(deduplicated, F.col(result_col)).drop(result_col)
    )
