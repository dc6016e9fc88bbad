"""Word-level suffix array for one shard of documents."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimladder.llm.words import NumberedWords, Words


class Matches(NamedTuple):
    """Each pattern's match length in words and the suffix array range `low:high` of its matching suffixes."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_lengths(bounds: np.ndarray) -> np.ndarray:
    """Return the length of every suffix of the texts delimited by `bounds`."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def _pack_prefixes(symbols: np.ndarray, bits: int, prefix_length: int) -> np.ndarray:
    """Pack the first `prefix_length` symbols of each suffix into an integer that preserves lexicographic order."""
    prefixes = symbols.astype(np.int64)
    for offset in range(1, prefix_length):
        prefixes <<= bits
        prefixes[:-offset] |= symbols[offset:]
    return prefixes


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and rank array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits, 8)
    keys = _pack_prefixes(symbols, bits, prefix_length)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    pending = np.arange(size)
    while len(pending):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        order[pending] = suffixes = order[pending][key_order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        rank[suffixes] = np.maximum.accumulate(pending * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        pending = pending[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order, rank


class SuffixArray:
    """Suffix array in which document i spans `bounds[i]:bounds[i + 1]`, ending with a sentinel that never matches."""

    def __init__(self, words: Words | NumberedWords):
        encoded = words.array().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._n_marks = len(words.bounds) - 1
        symbols = np.insert(
            encoded.indices.to_numpy() + self._n_marks,
            words.bounds[1:],
            np.arange(self._n_marks),
        )
        self.bounds = words.bounds + np.arange(self._n_marks + 1)
        self.order, self.rank = sort_suffixes(symbols)
        self._first_slot = np.r_[0, np.cumsum(np.bincount(symbols)), len(symbols)]
        self._symbols, self._bits = (
            symbols,
            (len(self._vocabulary) + self._n_marks).bit_length(),
        )
        self.head_words = min(63 // self._bits, 8)

    def _symbols_of(self, words: pa.Array) -> np.ndarray:
        """Encode words as symbols, mapping all out-of-vocabulary words to one symbol that the shard does not use."""
        word_ids = pc.index_in(words, value_set=self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        return word_ids.to_numpy() + self._n_marks

    @cached_property
    def _sorted_heads(self) -> np.ndarray:
        return _pack_prefixes(self._symbols, self._bits, self.head_words)[self.order]

    def holds(self, texts: NumberedWords, lengths: np.ndarray) -> np.ndarray:
        """Check whether the first `lengths` words of each suffix occur in the shard, using one binary search each.

        `lengths` must not exceed `head_words`.
        """
        symbols = self._symbols_of(texts.vocabulary)[texts.numbers]
        unused_bits = (self.head_words - lengths) * self._bits
        search_keys = (
            _pack_prefixes(symbols, self._bits, self.head_words)
            >> unused_bits
            << unused_bits
        )
        # Search in ascending order for CPU cache locality.
        order = np.argsort(search_keys)
        ranks = np.empty(len(search_keys), np.int64)
        ranks[order] = np.searchsorted(self._sorted_heads[:-1], search_keys[order])
        return (self._sorted_heads[ranks] ^ search_keys) >> unused_bits == 0

    def slots_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes starting with each word. The range is empty if the word is not in the shard."""
        symbols = self._symbols_of(words)
        return self._first_slot[symbols], self._first_slot[symbols + 1]

    def narrow(
        self, matches: Matches, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each match range to the suffixes whose continuation is in the suffix array range `low:high`."""
        return self._bisect(matches, low), self._bisect(matches, high)

    def _bisect(self, matches: Matches, target_rank: np.ndarray) -> np.ndarray:
        low, high = (
            np.where(matches.length > 0, bound, target_rank)
            for bound in (matches.low, matches.high)
        )
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            is_before = (
                self.rank[self.order[middle] + matches.length[pending]]
                < target_rank[pending]
            )
            low[pending[is_before]] = middle[is_before] + 1
            high[pending[~is_before]] = middle[~is_before]
            pending = pending[low[pending] < high[pending]]
        return low


class SuffixSearch:
    """Vectorized binary search for all suffixes of a batch of texts.

    N-grams of 1, 2, 4, ... words are located first, each by combining its two halves. A match of n words then takes
    log n searches, which avoids quadratic cost when the shard contains a long text in full.
    """

    def __init__(self, index: SuffixArray, texts: Words | NumberedWords):
        self._index = index
        self.remaining = suffix_lengths(texts.bounds)
        self._runs = []
        (low, high), width = index.slots_of(texts.array()), 1
        while (is_found := low < high).any():
            self._runs.append((width, low.astype(np.int32), high.astype(np.int32)))
            pos = np.flatnonzero(is_found & (self.remaining >= 2 * width))
            pos = pos[is_found[pos + width]]
            first_halves = Matches(np.full(len(pos), width), low[pos], high[pos])
            combined_ranges = index.narrow(
                first_halves, low[pos + width], high[pos + width]
            )
            low, high = np.zeros((2, len(texts)), np.int64)
            low[pos], high[pos] = combined_ranges
            width *= 2

    def longest(self, starts: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Find the longest prefix of each suffix that occurs in the shard, up to `max_lengths` words."""
        matches = Matches(*np.zeros((3, len(starts)), np.int64))
        for width, ngram_low, ngram_high in reversed(self._runs):
            candidates = np.flatnonzero(matches.length + width <= max_lengths)
            pos = starts[candidates] + matches.length[candidates]
            exists = ngram_low[pos] < ngram_high[pos]
            candidates, pos = candidates[exists], pos[exists]
            low, high = self._index.narrow(
                Matches(*(field[candidates] for field in matches)),
                ngram_low[pos],
                ngram_high[pos],
            )
            is_extended = low < high
            matches.length[candidates[is_extended]] += width
            (
                matches.low[candidates[is_extended]],
                matches.high[candidates[is_extended]],
            ) = (low[is_extended], high[is_extended])
        return matches
