import textwrap
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimladder.llm.crf import ChainModel
from claimladder.llm.documents import read_table
from claimladder.llm.quality import (
    PRIOR_MODEL,
    assess_quality,
    fit_labeller,
    filter_by_quality,
    build_line_examples,
)
from claimladder.llm.queries import quality_rules
from tests.llm.brute_force import spaced_words, get_ngrams
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_df,
    build_edge_case_documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# A synthetic navigation bar.
MENU = "Home | News | Sport | Weather | Shop | Contact | Login | Register"


def expected(docs) -> Counter:
    results = Counter()
    for doc_id, text in docs:
        words, lines = spaced_words(text), [
            line for line in (text or "").split("\n") if spaced_words(line)
        ]
        ngram_counts = Counter(get_ngrams(words, 8))
        repeat_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words, 8))
            if ngram_counts[ngram] > 1
        ]
        n_repeated = len(
            {start + offset for start in repeat_starts for offset in range(8)}
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        has_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
        word_stats = len(words), sum(map(len, words))
        results[
            doc_id,
            *word_stats,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
            has_failed,
        ] += 1
    return results


def score_all_label_sequences(
    model: ChainModel, features: np.ndarray
) -> dict[tuple[int, ...], float]:
    return {
        labels: labels @ (features @ model.weights)
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 1, 1, 8, 11])
    model = ChainModel(rng.normal(size=3), rng.normal(0, 2, (2, 2)))
    features = rng.normal(size=(11, 3))
    chain_scores = [
        score_all_label_sequences(model, features[start:end])
        for start, end in pairwise(offsets)
    ]
    assert model.decode(features, offsets).tolist() == [
        label for scores in chain_scores for label in max(scores, key=scores.get)
    ]
    log_partition, gradient = model.expectations(features, offsets)
    assert log_partition == pytest.approx(
        sum(np.logaddexp.reduce(list(scores.values())) for scores in chain_scores)
    )
    delta = rng.normal(0, 1e-7, 7)
    perturbed_model = ChainModel(
        model.weights + delta[:3], model.transitions + delta[3:].reshape(2, 2)
    )
    assert perturbed_model.expectations(features, offsets)[
        0
    ] - log_partition == pytest.approx(gradient @ delta, rel=1e-4)


def test_model_learns_from_labelled_lines(spark):
    texts = [
        f"{generate_text(seed, 40)}\n{' '.join(str(seed * n) for n in range(30))}."
        for seed in range(1, 40)
    ]
    examples = [(text, [False, True]) for text in texts[1:]] + [
        (None, [True]),
        ("a\nb", [True]),
        ("a", [None]),
    ]
    model = fit_labeller(
        spark.createDataFrame(examples, "text string, is_content array<boolean>"),
        penalty=0.01,
    )
    assert assess_quality(
        create_df(spark, [(1, texts[0])]), model
    ).first().boilerplate_lines == [0]


def test_filters_by_content_share_threshold(spark):
    menus = "\n".join(MENU.replace(" |", f"{i} |") for i in range(6))
    docs = create_df(
        spark,
        [
            (1, f"{MENU}\n\n{generate_text(1, 80)}\n<<< BACK"),
            (2, f"{menus}\n{generate_text(2, 40)}"),
        ],
    )
    article, listing = assess_quality(docs).orderBy("doc_id").collect()
    assert (article.boilerplate_lines, article.content_share, article.kept) == (
        [0, 4],
        80 / 97,
        True,
    )
    assert (listing.base_failed, listing.content_share, listing.kept) == (
        False,
        40 / 130,
        False,
    )
    assert filter_by_quality(docs, min_content_share=40 / 130).count() == 2


@pytest.fixture(scope="module")
def held_out(spark, larger_sample):
    """Return a model trained on half of the labelled documents, along with the held-out half."""
    docs, labels = (
        read_table(spark, larger_sample, name) for name in ("documents", "labels")
    )
    model = fit_labeller(build_line_examples(docs, labels.filter("doc_id % 2 = 0")))
    return (
        model,
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", "text")
        .collect(),
    )


def compute_retention_rates(spark, model: ChainModel, docs) -> dict[int, float]:
    scored_df = assess_quality(
        create_df(spark, docs, ("quality", "text")), model
    ).filter("NOT base_failed")
    return dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )


def wrap_text(text: str, width: int) -> str:
    return "\n".join(
        textwrap.fill(line, width, break_long_words=False) for line in text.split("\n")
    )


def test_predictions_match_held_out_labels(spark, held_out):
    retention_rates = compute_retention_rates(spark, *held_out)
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.03


@pytest.mark.parametrize("width", [60, 72, 100])
def test_predictions_are_robust_to_line_wrapping(spark, held_out, width):
    model, docs = held_out
    retention_rates = compute_retention_rates(
        spark, model, [(quality, wrap_text(text, width)) for quality, text in docs]
    )
    print(width, retention_rates)
    assert retention_rates[1] >= 0.95 and retention_rates[0] < 0.05


@pytest.mark.parametrize("width", [72, 10**6])
def test_detects_boilerplate_injected_into_held_out_documents(spark, held_out, width):
    model, docs = held_out
    bodies = [wrap_text(text, width) for quality, text in docs if quality == 1]
    injected_df = create_df(
        spark,
        [
            (body.count("\n") + 2, f"{MENU}\n{body}\n<< Back | Top | Next >>")
            for body in bodies
        ],
    )
    rows = assess_quality(injected_df, model).filter("NOT base_failed").collect()
    n_true_positives = sum(
        len({0, row.doc_id} & set(row.boilerplate_lines)) for row in rows
    )
    n_false_positives = (
        sum(len(row.boilerplate_lines) for row in rows) - n_true_positives
    )
    print(
        width,
        n_true_positives / (2 * len(rows)),
        n_false_positives / sum(row.doc_id - 1 for row in rows),
    )
    assert (
        n_true_positives / (2 * len(rows)) > 0.95
        and n_false_positives / sum(row.doc_id - 1 for row in rows) < 0.1
    )


def test_unlabelled_corpus_falls_back_to_prior_model(
    spark, larger_sample, tmp_path, caplog
):
    (tmp_path / "documents.parquet").symlink_to(f"{larger_sample}/documents.parquet")
    scored_df = quality_rules(spark, str(tmp_path)).filter("NOT base_failed")
    labelled_df = scored_df.join(read_table(spark, larger_sample, "labels"), "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert "holds no labels" in caplog.text
    assert retention_rates[1] > 0.99 and retention_rates[0] < retention_rates[1]


def test_computes_metrics_for_edge_case_rows_with_conflicting_columns(spark, sample):
    docs = (
        build_edge_case_documents()
        + read_sample_documents(sample)
        + [(1, "a " * 8), (2, "a " * 9), (3, "x\n\n \n\nx\nx\r\n #é")]
    )
    input_df = with_conflicting_columns(create_df(spark, docs)).withColumn(
        "kept", F.lit("old")
    )
    result = assess_quality(input_df).collect()
    assert to_multiset(result, *METRIC_COLUMNS) == expected(docs)
    assert not any(row.kept and row.base_failed for row in result)
    assert_columns_preserved(result)
    retained_rows = filter_by_quality(input_df).collect()
    assert to_multiset(retained_rows, "doc_id", "text") == to_multiset(
        (row for row in result if row.kept), "doc_id", "text"
    )
    assert {row.kept for row in retained_rows} == {"old"}


def test_handles_edge_case_labels_and_empty_inputs(spark):
    docs = create_df(spark, build_edge_case_documents())
    schema = "doc_id long, quality int"
    labels = spark.createDataFrame(
        [(1, 1), (1, 0), (3, None), (None, 1), (10, 1), (11, 0), (17, 1)], schema
    )
    examples = build_line_examples(docs, labels)
    assert sorted(map(tuple, examples.collect())) == [
        ("", [False]),
        (generate_text(1, 60), [False, False]),
    ]
    assert np.array_equal(
        fit_labeller(examples.filter("text = ''")).weights, PRIOR_MODEL.weights
    )
    assert fit_labeller(build_line_examples(docs, labels.limit(0))) is PRIOR_MODEL
    assert assess_quality(create_df(spark, [])).collect() == []
