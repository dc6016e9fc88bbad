"""Detect license statements with ordered signature rules.

An Aho-Corasick prefilter finds rule keywords in a single pass, and only rules with a keyword hit run their patterns,
so most texts skip regex matching. Overlapping detections are then resolved by priority and containment. No shuffle
is required.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimladder.llm.documents import expand_struct
from claimladder.llm.license_rules import RULES, Rule
from claimladder.llm.tasks import list_array, make_text_udf, struct_array
from claimladder.llm.words import Words

_DETECTION = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "confidence": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "quote": pa.string(),
        "is_suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_SCHEMA = (
    "n_words long, detections array<struct<label: string, kind: string, confidence: double, start: long, end: long,"
    " quote: string, is_suppressed: boolean>>"
)

# Non-ASCII word separators in UTF-8: Latin-1 symbols (except letters and the copyright sign), general and CJK
# punctuation, the trademark and minus signs, and the byte-order mark. Byte 0xFF never occurs in valid UTF-8.
_TYPOGRAPHIC_MARKS = re.compile(
    rb"\xc2[^\xa9\xaa\xb5\xba]|\xe2\x80.|\xe2\x81[\x80-\xaf]|\xe3\x80.|\xe2\x84\xa2|\xe2\x88\x92|\xef\xbb\xbf|\xff"
)
_VERSION_PLUS = re.compile(rb"\+(?<=[0-9]\+)(?![+0-9A-Za-z\x80-\xff])")
_OR_LATER = b"\xff"

# (rule index, start, end), with the span in word or byte offsets.
_Match = tuple[int, int, int]


@cache
def _compile_rules(
    rules: tuple[Rule, ...], is_base: bool
) -> tuple[ahocorasick.Automaton, list[re.Pattern]]:
    """Build the keyword prefilter for the base or non-base rules, and compile the patterns of all rules."""
    prefilter = ahocorasick.Automaton()
    for rule_idx, rule in enumerate(rules):
        for keyword in rule.keywords if (rule.kind == "base") == is_base else ():
            prefilter.add_word(
                f" {keyword}", (*prefilter.get(f" {keyword}", ()), rule_idx)
            )
    prefilter.make_automaton()
    return prefilter, [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]


def _find_matches(
    prefilter: ahocorasick.Automaton, patterns: list[re.Pattern], padded_text: str
) -> list[_Match]:
    """Return all matches with word offsets. The text must have one space before and after each word."""
    matches = []
    for rule_idx in set().union(
        *{rule_indices for _, rule_indices in prefilter.iter(padded_text)}
    ):
        word_idx, char_offset = 0, 0
        for match in patterns[rule_idx].finditer(padded_text):
            word_idx = word_idx + padded_text.count(" ", char_offset, match.start())
            char_offset = match.start()
            matches.append((rule_idx, word_idx, word_idx + match[0].count(" ")))
    return matches


def _resolve_overlaps(
    matches: list[_Match], rules: Sequence[Rule], n_bytes: int
) -> set[_Match]:
    """Drop matches that overlap an accepted match of higher priority or are contained in one of equal priority."""
    sorted_matches = sorted(
        matches,
        key=lambda match: (-rules[match[0]].priority, match[1], -match[2], match[0]),
    )
    is_covered = np.zeros(n_bytes, bool)
    accepted = set()
    for _, priority_group in groupby(
        sorted_matches, key=lambda match: rules[match[0]].priority
    ):
        higher_priority_mask = is_covered.copy()
        max_end = 0
        for rule_idx, start, end in priority_group:
            if end > max_end and not higher_priority_mask[start:end].any():
                accepted.add((rule_idx, start, end))
                is_covered[start:end], max_end = True, end
    return accepted


def _normalise_punctuation(texts: pa.Array) -> pa.Array:
    """Replace typographic marks with spaces and a version's trailing "+" with a sentinel, preserving byte offsets."""
    normalised = [
        _VERSION_PLUS.sub(
            _OR_LATER, _TYPOGRAPHIC_MARKS.sub(lambda match: b" " * len(match[0]), text)
        )
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(normalised, pa.binary())


def _locate_matches(
    rules: tuple[Rule, ...], is_base: bool, words: Words
) -> Iterator[list[_Match]]:
    """Yield each text's matches for the base or non-base rules, with byte offsets."""
    prefilter, patterns = _compile_rules(rules, is_base)
    joined_texts = pc.binary_join(
        list_array(words.bounds, words.array()), pa.scalar(b" ")
    )
    for row, text in enumerate(joined_texts.to_numpy(zero_copy_only=False)):
        expanded = text if is_base else text.replace(_OR_LATER, b" or later")
        matches = (
            _find_matches(prefilter, patterns, f" {expanded.decode(errors='replace')} ")
            if len(prefilter)
            else []
        )
        if matches:
            indices = np.arange(*words.bounds[row : row + 2])
            has_plus = (
                np.frombuffer(words.data, np.uint8)[words.ends[indices] - 1]
                == _OR_LATER[0]
            )
            indices = indices if is_base else np.repeat(indices, 1 + 2 * has_plus)
            starts, ends = (
                words.starts[indices] - words.text_bounds[row],
                words.ends[indices] - words.text_bounds[row],
            )
            ends[:-2] -= (
                indices[:-2] == indices[2:]
            )  # Exclude the trailing "+" from the version number's span.
            matches = [
                (rule_idx, starts[start], ends[end - 1])
                for rule_idx, start, end in matches
            ]
        yield matches


def _detect_licenses(rules: tuple[Rule, ...], texts: pa.Array) -> pa.StructArray:
    words = Words.normalised(texts)
    detections = [[] for _ in texts]
    matches_by_row = zip(
        _locate_matches(rules, True, words),
        _locate_matches(rules, False, Words.normalised(_normalise_punctuation(texts))),
    )
    for row, (base_matches, other_matches) in enumerate(matches_by_row):
        if not (matches := base_matches + other_matches):
            continue
        raw_bytes = texts[row].as_buffer().to_pybytes()
        word_starts = (
            words.starts[slice(*words.bounds[row : row + 2])] - words.text_bounds[row]
        )
        accepted = _resolve_overlaps(matches, rules, len(raw_bytes))
        for rule_idx, start, end in sorted(
            matches, key=lambda match: (match[1], match[0])
        ):
            rule = rules[rule_idx]
            quote = raw_bytes[start:end].decode(errors="replace")
            word_span = np.searchsorted(
                word_starts, start, "right"
            ) - 1, np.searchsorted(word_starts, end)
            is_suppressed = (rule_idx, start, end) not in accepted
            detections[row].append(
                (
                    rule.label,
                    rule.kind,
                    rule.confidence,
                    *word_span,
                    quote,
                    is_suppressed,
                )
            )
    return struct_array(
        n_words=np.diff(words.bounds),
        detections=pa.array(detections, pa.list_(_DETECTION)),
    )


def distinct_labels(detections: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(detections["label"])))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `n_words`, all `detections`, the distinct unsuppressed `licenses`, and their highest confidence as `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each detection has its
    rule's `label`, `kind` and `confidence`, word offsets `start` and `end` (zero-based, end-exclusive) and the matched
    text as `quote`. `is_suppressed` is true if it overlaps an unsuppressed detection of higher priority or is
    contained in one of equal priority; ties on identical spans go to the earlier rule. This prevents "Lesser General
    Public License" from also being classified as GPL.

    Only `base` rules match without further normalisation. For all other rules, curly quotes, dashes and non-breaking
    spaces also separate words, and a "+" after a version expands to "or later".

    Null or empty text yields no words, no detections and a score of 0. Text is never truncated. Rows are processed
    independently, so ids may be null or duplicated. Empty input returns an empty DataFrame. Other columns pass
    through unchanged, including nulls, unless an output column has the same name.
    """
    if not (rules and all(rule.keywords for rule in rules)):
        raise ValueError("A scan needs at least one rule, and every rule a keyword.")
    scanned_docs = expand_struct(
        docs,
        make_text_udf(
            docs.sparkSession,
            partial(_detect_licenses, tuple(rules)),
            _SCAN_RESULT_SCHEMA,
        ),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["is_suppressed"])
    score = F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0))
    return scanned_docs.withColumns(
        {"licenses": distinct_labels(unsuppressed), "score": score}
    )
