"""TF-IDF vectors of word shingles, their weighted Jaccard similarity, and MinHash signatures that estimate it."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimladder.llm.words import (
    Words,
    counts_to_bounds,
    mix64,
    segment_ids,
    window_hashes,
    window_starts,
)

# IDF cap: shingles that occur in at most one in this many documents all get the same IDF.
MAX_IDF_RATIO = 100

_TABLE_BITS = 12
_SHINGLE_BATCH_SIZE = 512
_BINS = 2048


class Shingles:
    """The distinct shingles of each text. A text with at least one but fewer than `width` words is a single shingle.

    The sorted hashes of text i are `keys[key_at[bounds[i]:bounds[i + 1]]]`; `counts` holds their term frequencies.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words.normalised(texts)
        n_words = np.diff(words.bounds)
        short_rows = np.flatnonzero((0 < n_words) & (n_words < width))
        short_hashes = np.zeros(len(short_rows), np.uint64)
        for step in range(width - 1):
            active = n_words[short_rows] > step
            short_hashes[active] = mix64(
                short_hashes[active]
                + words.hashes[words.bounds[short_rows[active]] + step]
            )
        hashes = np.r_[
            window_hashes(words.hashes, width)[window_starts(words.bounds, width)],
            short_hashes,
        ]
        rows = np.r_[
            segment_ids(counts_to_bounds(np.maximum(n_words - width + 1, 0))),
            short_rows,
        ]
        del words
        self.keys, key_indices = np.unique(hashes, return_inverse=True)
        row_key_pairs, self.counts = np.unique(
            rows << 32 | key_indices, return_counts=True
        )
        self.key_at = row_key_pairs & 0xFFFFFFFF
        self.bounds = np.searchsorted(row_key_pairs, np.arange(len(texts) + 1) << 32)


def tf_idf(
    term_counts: np.ndarray, document_frequencies: np.ndarray, n_documents: int
) -> np.ndarray:
    """Return sublinear term frequency times smoothed inverse document frequency, which is always at least 1.

    The IDF ratio is capped at `MAX_IDF_RATIO`, so only shingles common across the corpus are down-weighted. Without the
    cap, each extra near-duplicate would down-weight a cluster's shared text relative to each member's edits, eventually
    splitting the cluster.
    """
    idf_ratio = np.minimum(
        (1 + n_documents) / (1 + document_frequencies), MAX_IDF_RATIO
    )
    return (1 + np.log(term_counts)) * (1 + np.log(idf_ratio))


class Vector(NamedTuple):
    """A text's `total` weight, plus the sorted hashes and the weights of the shingles it shares with other texts."""

    total: float
    shingles: np.ndarray
    weights: np.ndarray

    def similarity(self, other: "Vector") -> float:
        """Return the weighted Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights."""
        indices = np.searchsorted(other.shingles[:-1], self.shingles)
        is_shared = other.shingles[indices] == self.shingles
        overlap = np.minimum(self.weights, other.weights[indices])[is_shared].sum()
        return overlap / (self.total + other.total - overlap)


def overlap_upper_bounds(vectors: Sequence[Vector]) -> np.ndarray:
    """Return pairwise upper bounds on the weighted overlap of a small set of vectors.

    Binning weights can only increase the overlap, and the minimum of two sums is at most their geometric mean, so one
    matrix product bounds all pairs. The bound is close for texts of a few hundred words.
    """
    bins = ((vector.shingles % _BINS).astype(np.int64) for vector in vectors)
    sqrt_weights = np.sqrt(
        [
            np.bincount(bin_ids, vector.weights, _BINS)
            for bin_ids, vector in zip(bins, vectors)
        ]
    )
    gram_matrix = sqrt_weights @ sqrt_weights.T
    return np.minimum(
        gram_matrix, np.minimum.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )


@cache
def _variate_tables(n_samples: int) -> np.ndarray:
    """Build four exponential variate tables and one uniform table, each indexed by different bits of a shingle hash."""
    tables = np.empty((5, 1 << _TABLE_BITS, n_samples), np.float32)
    for i, table in enumerate(tables):
        counter = np.arange(i * table.size, (i + 1) * table.size, dtype=np.uint64) + 1
        uniform = (
            (mix64(counter * np.uint64(0x9E3779B97F4A7C15)) >> 12) + 0.5
        ).reshape(table.shape) * 2.0**-52
        table[:] = uniform if i == 4 else -np.log(uniform)
    return tables


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a signature with Ioffe's improved consistent weighted sampling (2010), hashing each sample to 64 bits.

    The probability that two vectors match on a sample equals their weighted Jaccard similarity.
    """
    tables = _variate_tables(n_samples)
    sample_ids = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        rows = [
            (shingles[batch] >> i * _TABLE_BITS).astype(np.uint16) % tables.shape[1]
            for i in range(5)
        ]
        r, r2, c, c2, beta = (
            table.take(indices, axis=0) for table, indices in zip(tables, rows)
        )
        r += r2
        c += c2
        t = np.floor(np.log(weights[batch]).astype(np.float32)[:, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        k_star = log_a.argmin(axis=0)
        t_star = t[k_star, sample_ids].astype(np.int64).view(np.uint64)
        samples = np.where(
            log_a[k_star, sample_ids] < min_log_a,
            mix64(shingles[batch][k_star] + mix64(t_star)),
            samples,
        )
        min_log_a = np.minimum(min_log_a, log_a[k_star, sample_ids])
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band of consecutive samples, salted by position so that different bands don't collide."""
    salted_hashes = mix64(samples + np.arange(len(samples), dtype=np.uint64))
    return salted_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
