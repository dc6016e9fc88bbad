"""Fuzzy join ids within an edit distance of 1, using symmetric deletion to avoid a cross join.

Two strings are within one edit only if deleting at most one character from each makes them equal. Each string is
expanded into its deletion neighbourhood (itself and all its deletion variants), and the variants serve as equi-join
keys. Matching strings differ by one character, so group size is bounded by the alphabet, not by the number of ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions.keys import all_not_null
from claimladder.operators.joins import bloom_prefilter
from claimladder.sources.scratch import materialized

# Longer strings are split into at most this many chunks, deleted one at a time, to keep cost linear in string length.
MAX_DELETIONS = 256


def _deletion_hashes_sql(text: str, length: str, place: str, by: Sequence[str]) -> str:
    """Build SQL that hashes `text` with each chunk deleted in turn, treating its length as `length`."""
    chunk_size = f"int(ceil(greatest({length}, 1) / {MAX_DELETIONS}))"
    remainder = f"concat(left({text}, at), right({text}, {length} - at - {chunk_size}))"
    variant = (
        f"struct(xxhash64({', '.join([*by, remainder])}) AS _variant, at AS {place})"
    )
    return f"transform(sequence(0, greatest({length}, 1) - 1, {chunk_size}), at -> {variant})"


def _explode_deletion_variants(
    rows: DataFrame, text: str, place: str, by: Sequence[str]
) -> DataFrame:
    """Explode `text` into one row per `_variant`, with the deletion position in the column named by `place`.

    Position -1 marks a variant that matches a deletion from a longer string.
    """
    deletions = _deletion_hashes_sql(text, f"length({text})", place, by)
    original = (
        f"array(struct(xxhash64({', '.join([*by, text])}) AS _variant, -1 AS {place}))"
    )
    longer_deletions = _deletion_hashes_sql(text, f"(length({text}) + 1)", place, by)
    insertions = f"transform({longer_deletions}, deletion -> struct(deletion._variant AS _variant, -1 AS {place}))"
    variants = f"concat({deletions}, IF(length({text}) < {MAX_DELETIONS}, {original}, {insertions}))"
    return rows.filter(all_not_null(text)).selectExpr("*", f"inline({variants})")


def join_within_one_edit(
    small: DataFrame, text: str, large: DataFrame, other: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct row pairs that match on `by` and have an edit `distance` of 0 or 1 between `text` and `other`.

    An edit inserts, deletes or replaces one code point. Strings may be empty or of any length, and nulls never match.
    The DataFrames must share only the `by` columns. A Bloom filter drops most unmatched variants of `large` before
    the shuffle.
    """
    lookup = materialized(_explode_deletion_variants(small, text, "_place", by))
    probe = bloom_prefilter(
        _explode_deletion_variants(large, other, "_other_place", by), lookup, "_variant"
    )
    candidates = lookup.join(probe, [*by, "_variant"]).filter(
        "_place = _other_place OR least(_place, _other_place) < 0"
    )
    pairs = candidates.drop("_variant", "_place", "_other_place").distinct()
    # Wrap the distance in a generator so it is computed once per pair instead of once per shared variant.
    return pairs.withColumn(
        "distance", F.explode(F.array(F.levenshtein(text, other, 1)))
    ).filter("distance >= 0")
