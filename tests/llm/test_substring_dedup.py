import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimladder.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.brute_force import spaced_words, get_ngrams
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def expected(docs, ngram_size: int = 13) -> Counter:
    min_rank_by_ngram = {}
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in docs]
    for rank, (_, text) in zip(ranks, docs):
        for ngram in get_ngrams(spaced_words(text), ngram_size):
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    results = Counter()
    for rank, (doc_id, text) in zip(ranks, docs):
        words = spaced_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words, ngram_size))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed = {start + offset for start in starts for offset in range(ngram_size)}
        results[
            doc_id,
            len(words),
            len(removed),
            tuple(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return results


def count_results(rows) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(spaced_words(row.text)))
        for row in rows
    )


def test_removes_13_word_but_not_12_word_duplicates_at_every_alignment(spark):
    docs = []
    for shift in range(8):
        for size in (12, 13):
            passage = " ".join(f"p{shift}.{size}.{i}" for i in range(size))
            doc_id = len(docs)
            docs += [
                (doc_id, "lead " * shift + passage),
                (doc_id + 1, f"one\ttwo\n{passage}  three\n"),
            ]
    result = (
        remove_duplicate_substrings(create_df(spark, docs)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in result] == [0, 0, 0, 13] * 8
    assert (result[3].text, [tuple(span) for span in result[3].repeats]) == (
        "one\ttwo\nthree\n",
        [(2, 15, 2, 0)],
    )
    assert result[1].text == docs[1][1]


@pytest.mark.parametrize("width, vocabulary", [(13, "ab"), (6, "abcde")])
def test_removes_dense_random_duplicates_across_blocks(spark, width, vocabulary):
    rng = random.Random(width)
    docs = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for doc_id in range(200)
    ]
    rng.shuffle(docs)
    result = remove_duplicate_substrings(
        create_df(spark, docs), width, block_bytes=800
    ).collect()
    assert count_results(result) == expected(docs, width)
    # Pad each text with its own sentinel so the words adjacent to a maximal repeat always differ.
    words = {doc_id: [doc_id, *spaced_words(text), doc_id] for doc_id, text in docs}
    for row in result:
        assert (
            len({i for span in row.repeats for i in range(span.start, span.end)})
            == row.n_removed
        )
        for start, end, source_id, offset in row.repeats:
            repeat = words[row.doc_id][start : end + 2]
            source = words[source_id][offset : offset + end - start + 2]
            assert source_id < row.doc_id and end - start >= width
            assert (
                repeat[1:-1] == source[1:-1]
                and repeat[0] != source[0]
                and repeat[-1] != source[-1]
            )


def test_each_repeat_references_source_containing_full_span(spark):
    def make_passage(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    docs = [
        (1, make_passage("a", 0, 13)),
        (2, f"x {make_passage('a', 7, 20)}"),
        (3, make_passage("a", 0, 20)),
        (4, make_passage("a", 0, 20)),
    ]
    docs += [
        (5, make_passage("b", 0, 20)),
        (5, f"x {make_passage('b', 1, 30)}"),
        (6, make_passage("b", 0, 30)),
    ]
    spans = {
        row.doc_id: [tuple(span) for span in row.repeats]
        for row in remove_duplicate_substrings(create_df(spark, docs)).collect()
    }
    assert spans[3] == [(0, 13, 1, 0), (7, 20, 2, 1)]
    assert spans[4] == [(0, 13, 1, 0), (0, 20, 3, 0), (7, 20, 2, 1)]
    assert spans[6] == [(0, 20, 5, 0), (1, 30, 5, 1)]


def test_deduplicates_passage_shared_by_a_third_of_documents(spark):
    passage = generate_text(0, 55)
    docs = [
        (
            n,
            f"{generate_text(n, 5 + n % 17)} {passage * (n % 3 == 0)} {generate_text(-n - 10**6, 9)}",
        )
        for n in range(1, 600)
    ]
    assert count_results(
        remove_duplicate_substrings(
            create_df(spark, docs), block_bytes=10_000
        ).collect()
    ) == expected(docs)


def test_handles_many_identical_rows_across_blocks(spark):
    docs = (
        [(1, generate_text(1, 30))] * 200
        + [(None, generate_text(2, 30))] * 200
        + [(2, generate_text(1, 30)), (3, generate_text(2, 30))]
    )
    result = remove_duplicate_substrings(
        with_conflicting_columns(create_df(spark, docs)), block_bytes=5_000
    ).collect()
    assert count_results(result) == expected(docs)
    assert_columns_preserved(result)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = build_edge_case_documents() + [(21, "ha " * 14)]
    result = remove_duplicate_substrings(
        with_conflicting_columns(create_df(spark, docs)).withColumn(
            "n_words", F.lit("old")
        )
    ).collect()
    assert count_results(result) == expected(docs)
    assert {row.text for row in result if row.doc_id == 10} == {None}
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_df(spark, [])).collect() == []
