"""Batch tokenization that encodes each distinct word only once per batch."""

import codecs
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimladder.llm.tasks import binary_array, concat_bytes
from claimladder.llm.words import counts_to_bounds, concat_ranges

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_ASCII_NON_LETTER = bytes(byte < 0x80 and not _LETTER[byte] for byte in range(256))
# No Unicode whitespace character starts with one of these bytes in UTF-8.
_VISIBLE_START = bytes(
    0x20 < byte < 0x7F or 0xC3 <= byte <= 0xE0 or byte >= 0xE4 for byte in range(256)
)
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


class Encoder:
    """Batch encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges across certain boundaries, such as the end of a run of letters. Texts are
    split at those boundaries and the segments are deduplicated before encoding. Splitting is skipped for other
    tokenizers and for texts that contain a special token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        self._can_cut = is_plain_byte_level and self._tokenizer.normalizer is None
        self._special = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        buffer, text_bounds = concat_bytes(texts)
        data = buffer.to_pybytes()
        special_tokens = [token.decode() for token in self._special if token in data]
        split_mask = (
            safe_split_mask(data, text_bounds)
            if self._can_cut
            else np.zeros(len(data) + 1, bool)
        )
        if special_tokens:
            split_mask[:-1] &= ~np.repeat(
                _contains_any(texts, special_tokens), np.diff(text_bounds)
            )
        split_mask[text_bounds] = True
        splits = np.flatnonzero(split_mask)
        segments = binary_array(
            splits, np.frombuffer(data, np.uint8)
        ).dictionary_encode()
        ids, starts, counts = self._encode_parts(segments.dictionary, special_tokens)
        indices = segments.indices.to_numpy()
        counts = counts[indices]
        return (
            ids[concat_ranges(starts[indices], counts)],
            counts_to_bounds(counts)[np.searchsorted(splits, text_bounds)],
        )

    def _encode_parts(
        self, segments: pa.Array, special_tokens: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all token ids, plus each segment's offset and token count. Plain words skip pre-tokenization."""
        strings = segments.view(pa.string())
        is_word = pc.match_substring_regex(strings, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._can_cut & ~_contains_any(strings, special_tokens)
        data, bounds = concat_bytes(segments.filter(is_word))
        mapped_text = codecs.charmap_decode(data, "strict", _ALPHABET)[0]
        bounds = bounds.tolist()
        ids = array("I")
        ends = array("q")
        tokenize = self._tokenizer.model.tokenize
        for start, end in zip(bounds, bounds[1:]):
            ids.extend([token.id for token in tokenize(mapped_text[start:end])])
            ends.append(len(ids))
        for segment in segments.filter(~is_word).to_numpy(zero_copy_only=False):
            ids.extend(
                self._tokenizer.encode(
                    segment.decode(errors="replace"), add_special_tokens=False
                ).ids
            )
            ends.append(len(ids))
        order = np.argsort(~is_word, kind="stable")
        bounds = np.r_[0, np.asarray(ends)]
        starts, counts = np.empty((2, len(segments)), np.int32)
        starts[order], counts[order] = bounds[:-1], np.diff(bounds)
        return np.asarray(ids), starts, counts


def _contains_any(texts: pa.Array, substrings: list[str]) -> np.ndarray:
    found = np.zeros(len(texts), bool)
    for substring in substrings:
        found |= (
            pc.match_substring(texts, substring)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
    return found


def safe_split_mask(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries at which splitting does not change pre-tokenization."""
    codes = np.frombuffer(data, np.uint8)
    is_letter, is_non_letter, is_visible = (
        np.frombuffer(data.translate(table), bool)
        for table in (_LETTER, _ASCII_NON_LETTER, _VISIBLE_START)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[text_bounds] = True
    next_is_visible = is_visible[1:] & ~split_mask[1:-1]
    ends_line = (codes[:-1] == 0x0A) & next_is_visible
    split_mask[:-2] |= ends_line | (codes[:-1] == 0x20) & next_is_visible
    split_mask[1:-1] |= ends_line | is_letter[:-1] & is_non_letter[1:]
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    split_mask[2:-1] |= (
        (codes[:-2] == 0xC3) & (codes[1:-1] | 0x20 != 0xB7) & is_non_letter[2:]
    )
    return split_mask
