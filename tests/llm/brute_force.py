"""Brute-force reference implementations of the operators, for small inputs."""

import math
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from tests.llm.corpora import Document

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def get_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def compute_tf_idf_vectors(texts: list[str | None]) -> list[dict]:
    words_per_doc = [normalised_words(text) for text in texts]
    shingle_counts = [
        Counter(get_ngrams(words, max(min(len(words), 5), 1)))
        for words in words_per_doc
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    inverse_doc_freq = {
        shingle: min((1 + len(texts)) / (1 + n), 100) for shingle, n in doc_freq.items()
    }
    return [
        {
            shingle: (1 + math.log(n)) * (1 + math.log(inverse_doc_freq[shingle]))
            for shingle, n in counts.items()
        }
        for counts in shingle_counts
    ]


def find_near_duplicate_groups(
    docs: list[Document], threshold: float = 0.8
) -> list[int]:
    """Return a duplicate group id for each row, comparing all pairs by weighted Jaccard similarity and exact text."""
    shingle_ids, vectors = {}, compute_tf_idf_vectors([text for _, text in docs])
    vectors = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids)): weight
            for shingle, weight in vector.items()
        }
        for vector in vectors
    ]
    total_weights, group_ids = [sum(vector.values()) for vector in vectors], list(
        range(len(docs))
    )
    for i, j in combinations(range(len(docs)), 2):
        shared_shingles = vectors[i].keys() & vectors[j].keys()
        overlap = sum(
            map(
                min,
                map(vectors[i].get, shared_shingles),
                map(vectors[j].get, shared_shingles),
            )
        )
        is_similar = (
            overlap
            and overlap / (total_weights[i] + total_weights[j] - overlap) >= threshold
        )
        if is_similar or (docs[i][1] or "") == (docs[j][1] or ""):
            group_ids = [
                group_ids[i] if group_id == group_ids[j] else group_id
                for group_id in group_ids
            ]
    return group_ids
