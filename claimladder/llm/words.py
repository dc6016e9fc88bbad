"""Vectorised word splitting and hashing on flat NumPy arrays, to avoid per-word Python loops in tasks.

Values for a batch of texts are concatenated, and the slice `bounds[i]:bounds[i + 1]` selects those of text i.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from claimladder.llm.tasks import binary_array, concat_bytes

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = counts_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all windows of `width` words that fit within a single text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of the `width` words starting at each position."""
    rolling_hashes = hashes.copy()
    for step in range(1, width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes[:-step] += hashes[step:]
    return mix64(rolling_hashes)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that marks the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class NumberedWords:
    """Dictionary-encoded words: word k is `vocabulary[numbers[k]]`."""

    vocabulary: pa.BinaryArray
    numbers: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.numbers)

    def array(self) -> pa.BinaryArray:
        return self.vocabulary.take(self.numbers)

    def take(self, text_indices: np.ndarray) -> "NumberedWords":
        lengths = np.diff(self.bounds)[text_indices]
        return NumberedWords(
            self.vocabulary,
            self.numbers[concat_ranges(self.bounds[text_indices], lengths)],
            counts_to_bounds(lengths),
        )


class Words:
    """The words of a batch of texts, stored as offsets into a shared byte buffer.

    Word k is `data[starts[k]:ends[k]]`, and text i is `data[text_bounds[i]:text_bounds[i + 1]]`.
    """

    def __init__(self, data: bytes, text_bounds: np.ndarray, word_byte_table: bytes):
        self.data, self.text_bounds = data, text_bounds
        self._inside = np.frombuffer(
            b"\0" + data.translate(word_byte_table) + b"\0", bool
        )
        prev_in_word = self._inside[:-1]
        next_in_word = self._inside[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, text_bounds)

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace without normalising."""
        data, bounds = concat_bytes(texts)
        return cls(data.to_pybytes(), bounds, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and split into runs of ASCII letters, digits and non-ASCII characters."""
        data, bounds = concat_bytes(texts)
        return cls(data.to_pybytes().lower(), bounds, _ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    def array(self) -> pa.BinaryArray:
        return binary_array(
            counts_to_bounds(self.ends - self.starts),
            np.frombuffer(self.data, np.uint8)[self._inside[1:-1]],
        )

    def numbered(self) -> NumberedWords:
        encoded = self.array().dictionary_encode()
        return NumberedWords(
            encoded.dictionary, encoded.indices.to_numpy(), self.bounds
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * _GOLDEN_GAMMA
            ^ blocks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            block = (
                blocks[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
