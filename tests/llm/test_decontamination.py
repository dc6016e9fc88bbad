import random
from collections import Counter, defaultdict
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimladder.llm.decontamination import (
    PORTION_BYTES,
    flag_contamination,
    find_longest_matches,
    remove_contaminated,
)
from claimladder.llm.suffix_array import (
    SuffixSearch,
    SuffixArray,
    sort_suffixes,
    suffix_lengths,
)
from claimladder.llm.words import Words
from claimladder.sources.scratch import get_checkpoint_dir
from tests.llm.brute_force import normalised_words, get_ngrams
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_df,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ITEM_COLUMNS = ("item_id", "text")
TEXTS = st.lists(st.text("abc", max_size=25), min_size=1, max_size=5)


def expected(docs, items) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = normalised_words(text)
        for ngram in get_ngrams(words, max(min(len(words), 10), 1)):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = Counter()
    for doc_id, text in docs:
        words = normalised_words(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for pos, ngram in enumerate(get_ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + ngram_size))
                    item_ids |= item_ids_by_ngram[ngram]
        results[
            doc_id,
            len(words),
            tuple(sorted(hit_positions)),
            tuple(sorted(item_ids)),
            bool(hit_positions),
        ] += 1
    return results


def count_results(rows) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids), r.contaminated)
        for r in rows
    )


def generate_random_texts(
    seed: int, n_texts: int, word_counts: range
) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices(["a", "B,", "b"], k=rng.choice(word_counts))))
        for n in range(n_texts)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=120))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    order, rank = sort_suffixes(np.array(symbols))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert rank[order].tolist() == list(range(len(symbols)))


@settings(max_examples=100, deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_suffix_search_finds_all_occurrences_of_longest_match(shard, items):
    items = [*items, shard[0] + "d"]
    index = SuffixArray(Words.normalised(pa.array(map(" ".join, shard), pa.string())))
    search = SuffixSearch(
        index, Words.normalised(pa.array(map(" ".join, items), pa.string()))
    )
    matches = search.longest(np.arange(len(search.remaining)), search.remaining)
    corpus = "".join(f"{text}$" for text in shard)
    for suffix, length, low, high in zip(
        (item[pos:] for item in items for pos in range(len(item))), *matches
    ):
        prefix_lengths = [
            len(commonprefix([suffix, corpus[pos:]])) for pos in range(len(corpus))
        ]
        assert length == max(prefix_lengths)
        assert sorted(index.order[low:high]) == [
            pos for pos, size in enumerate(prefix_lengths) if size == length > 0
        ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    TEXTS,
    st.lists(st.text("abcd", max_size=25), min_size=1, max_size=5),
    st.integers(1, 8),
)
def test_prefix_lookup_matches_substring_search(shard, items, prefix_length):
    index = SuffixArray(Words.normalised(pa.array(map(" ".join, shard), pa.string())))
    words = Words.normalised(pa.array(map(" ".join, items), pa.string())).numbered()
    expected_hits = [
        any(item[pos : pos + prefix_length] in text for text in shard)
        for item in items
        for pos in range(len(item))
    ]
    assert (
        index.holds(
            words, np.minimum(suffix_lengths(words.bounds), prefix_length)
        ).tolist()
        == expected_hits
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [
        (1, "Say: TWO, three; four-five (six) seven\neight nine ten ELEVEN. End"),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven"),
        (4, "an Élan vital, an élan vital"),
    ]
    benchmark_df = create_df(
        spark, [(10, item), (9, item), (7, "élan VITAL")], ITEM_COLUMNS
    )
    result = (
        flag_contamination(create_df(spark, docs), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.hit_words for row in result] == [list(range(1, 11)), [], [], [4, 5]]
    assert [row.item_ids for row in result] == [["10", "9"], [], [], ["7"]]
    assert (
        sorted(
            map(
                tuple,
                remove_contaminated(create_df(spark, docs), benchmark_df).collect(),
            )
        )
        == docs[1:3]
    )


@pytest.mark.parametrize("portion_bytes", [PORTION_BYTES, 150])
def test_dense_random_matches_with_whole_or_chunked_benchmark(spark, portion_bytes):
    docs = generate_random_texts(1, 150, range(40))
    items = generate_random_texts(2, 12, range(7, 18))
    result = flag_contamination(
        create_df(spark, docs * 2),
        create_df(spark, items, ITEM_COLUMNS),
        portion_bytes=portion_bytes,
    )
    assert count_results(result.collect()) == expected(docs * 2, items)


@pytest.mark.parametrize("portion_bytes", [PORTION_BYTES, 150])
def test_reports_longest_match_per_document(spark, portion_bytes):
    items = [
        *generate_random_texts(5, 12, range(6, 30)),
        (3, "a a a a a a a a a a a a a a"),
    ]
    docs = generate_random_texts(6, 80, range(40)) + [
        (100 + item_id, f"c {text} c {text}") for item_id, text in items[:12]
    ]
    longest_matches = dict.fromkeys(doc_id for doc_id, _ in docs)
    for doc_id, text in docs:
        words, matches = normalised_words(text), []
        for item_id, item in items:
            item_words = normalised_words(item)
            for item_start, doc_start in product(
                range(len(item_words)), range(len(words))
            ):
                length = len(commonprefix([item_words[item_start:], words[doc_start:]]))
                if length >= min(len(item_words), 10):
                    matches.append((length, doc_start, str(item_id), item_start))
        longest_matches[doc_id] = min(
            matches, key=lambda match: (-match[0], match), default=None
        )
    docs_df = create_df(spark, docs).repartition(5)
    result = flag_contamination(
        docs_df, create_df(spark, items, ITEM_COLUMNS), portion_bytes=portion_bytes
    ).collect()
    assert {row.doc_id: row.longest_match for row in result} == longest_matches
    assert None in longest_matches.values()


def test_longest_matches_across_shards(spark):
    docs = generate_random_texts(3, 40, range(30))
    items = generate_random_texts(4, 6, range(1, 25)) + [(6, "absent"), (7, None)]
    longest_matches = {}
    for item_id, item in items:
        item_words = normalised_words(item)
        for doc_id, text in docs:
            words = normalised_words(text)
            for item_start in range(len(item_words)):
                for doc_start in range(len(words)):
                    match = (
                        -len(
                            commonprefix([item_words[item_start:], words[doc_start:]])
                        ),
                        item_start,
                        doc_id,
                        doc_start,
                    )
                    longest_matches[item_id] = min(
                        longest_matches.get(item_id, match), match
                    )
    result = find_longest_matches(
        create_df(spark, docs).repartition(5),
        create_df(spark, items, ITEM_COLUMNS),
        portion_bytes=100,
    ).collect()
    assert sorted(map(tuple, result)) == [
        (str(key), -neg_length, *location)
        for key, (neg_length, *location) in longest_matches.items()
        if neg_length
    ]


def test_scans_corpus_once_for_chunked_benchmark_on_hadoop_only_filesystem(
    spark, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.portions.link./store", tmp_path.as_uri()
    )
    get_checkpoint_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", "viewfs://portions/store/shared")
    docs = generate_random_texts(1, 60, range(40))
    items = [*generate_random_texts(2, 12, range(7, 18)), (12, "?!" * 40)]
    create_df(session, docs).write.parquet(str(tmp_path / "documents"))
    docs_df = session.read.parquet(str(tmp_path / "documents"))
    benchmark_df = create_df(session, items, ITEM_COLUMNS)
    flagged_df = flag_contamination(docs_df, benchmark_df, portion_bytes=60)
    assert count_results(flagged_df.collect()) == expected(docs, items)
    assert len(list((tmp_path / "shared").rglob("part-*.parquet"))) > 3
    for result in (
        flagged_df,
        find_longest_matches(docs_df, benchmark_df, portion_bytes=60),
    ):
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan


def test_edge_case_rows_and_conflicting_columns(spark):
    docs = build_edge_case_documents()
    items = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (1, "tail"),
        (None, "one"),
        (2, None),
        (3, ""),
        (4, "?"),
    ]
    items += [(5, generate_text(7, 60_000)), (6, "ha " * 20_000)]
    docs_df = with_conflicting_columns(create_df(spark, docs)).withColumn(
        "contaminated", F.lit("old")
    )
    result = flag_contamination(
        docs_df, create_df(spark, items, ITEM_COLUMNS)
    ).collect()
    assert count_results(result) == expected(docs, items)
    assert_columns_preserved(result)
    clean_df = remove_contaminated(
        docs_df, create_df(spark, items, ITEM_COLUMNS), portion_bytes=100_000
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.collect(), "doc_id", "text") == to_multiset(
        (r for r in result if not r.contaminated), "doc_id", "text"
    )


def test_empty_tables(spark):
    assert (
        flag_contamination(
            create_df(spark, []), create_df(spark, [(1, "a b")], ITEM_COLUMNS)
        ).collect()
        == []
    )
    assert (
        remove_contaminated(
            create_df(spark, [(1, "a b"), (2, None)]),
            create_df(spark, [], ITEM_COLUMNS),
        ).count()
        == 2
    )
    assert (
        find_longest_matches(
            create_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_COLUMNS)
        ).collect()
        == []
    )
