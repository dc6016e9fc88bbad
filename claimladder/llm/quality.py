"""Filter documents by quality, keeping those that are mostly content.

A linear-chain conditional random field (CRF) labels each line of a document as content or boilerplate, based on the
line's surface features and its neighbours' labels. The features use no vocabulary, so one model works for any
space-delimited language. In hard-wrapped text, wrapped lines are merged into one logical line, so emails, README
files and text extracted from PDFs are scored like the same prose unwrapped. Labelling requires no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimladder.llm.crf import ChainModel
from claimladder.llm.documents import expand_struct
from claimladder.llm.tasks import list_array, make_text_udf, struct_array
from claimladder.llm.words import (
    Words,
    counts_to_bounds,
    interval_mask,
    mix64,
    segment_ids,
    segment_sums,
    window_hashes,
    window_starts,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5

# Range of common hard-wrap widths, in characters.
MIN_WRAP_WIDTH, MAX_WRAP_WIDTH = 40, 132

# Training sample limits: maximum number of documents and maximum document length.
MAX_EXAMPLES = 2_000
MAX_EXAMPLE_CHARS = 10_000

# Weight of each line feature before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": -1.0,
    "log_words": 1.0,
    "ends_sentence": 1.0,
    "short_words": 1.0,
    "symbols": -15.0,
    "punctuation": -5.0,
    "capitals": -5.0,
    "digits": -2.0,
    "stutters": -8.0,
    "repeated_words": -3.0,
    "is_duplicate": -2.0,
    "is_header": -0.5,
    "is_footer": -0.5,
}
PRIOR_MODEL = ChainModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, 0.0], [0.0, 0.5]])
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_PUNCTUATION = b"!\"'()+,-./:;=?@[\\]^_`{}~"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, content_share double, boilerplate_lines array<int>"
)


class _LineStats:
    """Statistics for each non-blank line. Text i spans lines `bounds[i]:bounds[i + 1]`.

    Each CRF step is one logical line: step k spans lines `steps[k]:steps[k + 1]`, all but the last of which wrap onto
    the next line. Text i spans steps `chains[i]:chains[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        split_texts = pc.split_pattern(texts, "\n")
        lines = split_texts.flatten()
        line_bounds = counts_to_bounds(split_texts.value_lengths().to_numpy())
        self._words = words = Words.spaced(lines)
        self.filled = np.flatnonzero(np.diff(words.bounds))
        self.bounds = np.searchsorted(self.filled, line_bounds)
        self._rows = segment_ids(self.bounds)
        self.numbers = self.filled - line_bounds[self._rows]
        self._word_bounds = np.r_[words.bounds[self.filled], len(words)]

        self.n_words = np.diff(self._word_bounds)
        self.n_chars = self._per_line(words.ends - words.starts) - self._count(
            _CONTINUATION_BYTES
        )
        self.n_symbols = self._count(_SYMBOLS)
        self.n_repeated = self._per_line(
            _flag_repeated_words(words.hashes, words.bounds[line_bounds])
        )
        line_codes = lines.dictionary_encode().indices.to_numpy()[self.filled]
        self.is_duplicate = np.ones(len(self.filled), bool)
        self.is_duplicate[
            np.unique(
                self._rows.astype(np.int64) << 32 | line_codes, return_index=True
            )[1]
        ] = False

        last_bytes = np.frombuffer(words.data, np.uint8)[
            words.ends[self._word_bounds[1:] - 1] - 1
        ]
        self._ends_sentence = np.isin(last_bytes, list(b'.?!"'))
        self.steps = np.r_[
            0,
            np.flatnonzero(~self._run_on(pc.utf8_length(lines).to_numpy()[self.filled]))
            + 1,
        ]
        self.chains = np.searchsorted(self.steps, self.bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per CRF step."""
        words = self._words
        step_ids = np.arange(len(self.steps) - 1)
        text_ids = segment_ids(self.chains)
        n_words = segment_sums(self.n_words, self.steps)
        n_chars = np.maximum(segment_sums(self.n_chars, self.steps), 1)
        repeats_previous = words.hashes == np.roll(words.hashes, 1)
        repeats_previous[self._word_bounds[self.steps[:-1]]] = False
        is_short_step = 4 * n_words < segment_sums(self.n_words, self.bounds)[text_ids]
        features = {
            "constant": np.ones(len(step_ids)),
            "log_words": np.log(np.minimum(n_words, 50)),
            "ends_sentence": self._ends_sentence[self.steps[1:] - 1],
            "short_words": segment_sums(
                self._per_line(np.isin(words.ends - words.starts, (2, 3))), self.steps
            )
            / n_words,
            "symbols": segment_sums(self.n_symbols, self.steps) / n_chars,
            "punctuation": segment_sums(self._count(_PUNCTUATION), self.steps)
            / n_chars,
            "capitals": segment_sums(self._count(_CAPITALS), self.steps) / n_chars,
            "digits": segment_sums(self._count(b"0123456789"), self.steps) / n_chars,
            "stutters": segment_sums(self._per_line(repeats_previous), self.steps)
            / n_words,
            "repeated_words": segment_sums(self.n_repeated, self.steps) / n_words,
            "is_duplicate": segment_sums(~self.is_duplicate, self.steps) == 0,
            "is_header": is_short_step & (step_ids == self.chains[text_ids]),
            "is_footer": is_short_step & (step_ids + 1 == self.chains[text_ids + 1]),
        }
        return np.column_stack([features[name] for name in PRIOR_WEIGHTS])

    def _run_on(self, line_lengths: np.ndarray) -> np.ndarray:
        """Flag hard-wrapped lines, which end only because the next word did not fit.

        Applies only to texts with at least a third of their words in such lines. A capitalised line that does not
        follow the end of a sentence is treated as a new item, as in a menu or a list of headings.
        """
        words = self._words
        first_words = self._word_bounds[:-1]
        text_widths = np.zeros(len(self.bounds) - 1, line_lengths.dtype)
        np.maximum.at(
            text_widths,
            self._rows,
            line_lengths * ((line_lengths <= MAX_WRAP_WIDTH) & (self.n_words > 1)),
        )
        wrap_width = text_widths[self._rows]
        fits_width = (line_lengths <= wrap_width) & (wrap_width >= MIN_WRAP_WIDTH)
        is_full = (
            line_lengths
            + 1
            + np.roll(words.ends[first_words] - words.starts[first_words], -1)
            > wrap_width
        )
        has_next_line = np.roll(fits_width, -1) & (
            np.roll(self.numbers, -1) == self.numbers + 1
        )
        has_next_line &= np.roll(self._rows, -1) == self._rows
        starts_uppercase = np.isin(
            np.frombuffer(words.data, np.uint8)[words.starts[first_words]],
            list(_CAPITALS),
        )
        line_wraps = (
            fits_width
            & is_full
            & has_next_line
            & (self._ends_sentence | ~np.roll(starts_uppercase, -1))
        )
        is_wrapped = 3 * segment_sums(
            self.n_words * line_wraps, self.bounds
        ) >= segment_sums(self.n_words, self.bounds)
        return line_wraps & is_wrapped[self._rows]

    def _per_line(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, self._word_bounds)

    def _count(self, byte_set: bytes) -> np.ndarray:
        offsets = np.flatnonzero(
            np.frombuffer(
                self._words.data.translate(bytes(b in byte_set for b in range(256))),
                bool,
            )
        )
        return np.diff(np.searchsorted(offsets, self._words.text_bounds))[self.filled]


def _flag_repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text."""
    starts = window_starts(bounds, REPEAT_WINDOW)
    keys = (
        window_hashes(hashes, REPEAT_WINDOW)
        ^ mix64(segment_ids(bounds).astype(np.uint64))
    )[starts]
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = starts[
        pc.is_in(pa.array(keys), value_set=duplicate_keys).to_numpy(
            zero_copy_only=False
        )
    ]
    return interval_mask(starts, starts + REPEAT_WINDOW, len(hashes))


def _compute_metrics(
    model: ChainModel, min_content_share: float, texts: pa.Array
) -> pa.StructArray:
    stats = _LineStats(texts)
    is_content = np.repeat(
        model.decode(stats.features(), stats.chains), np.diff(stats.steps)
    )
    n_words = segment_sums(stats.n_words, stats.bounds)
    n_repeated = segment_sums(stats.n_repeated, stats.bounds)
    content_share = segment_sums(stats.n_words * is_content, stats.bounds) / np.maximum(
        n_words, 1
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return struct_array(
        n_words=n_words,
        word_chars=segment_sums(stats.n_chars, stats.bounds),
        n_symbols=segment_sums(stats.n_symbols, stats.bounds),
        n_dup_lines=segment_sums(stats.is_duplicate, stats.bounds),
        n_repeat_words=n_repeated,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= min_content_share),
        content_share=content_share,
        boilerplate_lines=list_array(
            counts_to_bounds(~is_content)[stats.bounds],
            stats.numbers[~is_content].astype(np.int32),
        ),
    )


def _metrics_column(
    docs: DataFrame, model: ChainModel, min_content_share: float
) -> Column:
    return make_text_udf(
        docs.sparkSession,
        partial(_compute_metrics, model, min_content_share),
        _METRICS_SCHEMA,
    )


def assess_quality(
    docs: DataFrame,
    model: ChainModel = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics, `boilerplate_lines` (zero-based line numbers) and a `kept` flag to each document.

    Words are delimited by ASCII whitespace. The metrics are `n_words`, `word_chars`, `n_symbols` (`#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in repeated 8-grams) and
    `content_share` (the fraction of words in lines labelled as content). `base_failed` means fewer than 20 words, or
    over 30% repeated words. Any other document is kept if its `content_share` is at least `min_content_share`.

    Null or empty texts have no words, get metrics of 0 and are not kept. Long texts are never truncated. Label ties
    resolve to content. Rows are scored independently, so ids may be null or duplicated. Empty input returns an empty
    result. Other columns pass through, including nulls, unless they share a name with an output column.
    """
    return expand_struct(docs, _metrics_column(docs, model, min_content_share))


def filter_by_quality(
    docs: DataFrame,
    model: ChainModel = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the input rows that `assess_quality` flags as `kept`, without adding columns."""
    return docs.filter(_metrics_column(docs, model, min_content_share)["kept"])


def build_line_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> DataFrame:
    """Build line-level training examples from a hash-based sample of documents whose `quality` label is 0 or 1.

    All lines of a low-quality document are labelled as boilerplate. Lines of a high-quality document are labelled as
    content unless they appear in three or more sampled texts. If such lines make up at least a quarter of its
    characters, the document is dropped as a near-duplicate. Null ids, texts and labels are skipped. If an id has
    multiple labels, the lowest is used.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    sampled_docs = (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.length("text") <= max_chars)
        .groupBy("text")
        .agg(F.min("is_good").alias("is_good"))
        .select(
            F.xxhash64("text").alias("example"),
            "is_good",
            F.split("text", "\n").alias("lines"),
        )
        .orderBy("example")
        .limit(max_examples)
    )
    example_rank = F.dense_rank().over(Window.partitionBy("line").orderBy("example"))
    labelled_lines = (
        sampled_docs.select(
            "example", "is_good", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("holder", example_rank)
        .withColumn(
            "is_content",
            F.col("is_good") & (F.max("holder").over(Window.partitionBy("line")) < 3),
        )
    )
    return (
        labelled_lines.groupBy("example", "is_good")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "line", "is_content"))
            ).alias("lines"),
            (
                F.sum(F.length("line") * F.when(F.col("is_content"), 1).otherwise(-3))
                <= 0
            ).alias("is_copy"),
        )
        .filter("NOT (is_good AND is_copy)")
        .select(
            F.array_join("lines.line", "\n").alias("text"),
            F.col("lines.is_content").alias("is_content"),
        )
    )


def fit_labeller(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
    penalty: float = 1.0,
) -> ChainModel:
    """Fit the line labeller on rows with a `text` and an `is_content` array of one label per line.

    Uses a hash-based sample of up to `max_examples` rows of at most `max_chars` characters each. Rows with nulls or
    the wrong number of labels are skipped. `penalty` regularises the weights towards `PRIOR_MODEL`, which is returned
    if there are no valid examples.
    """
    n_labels = F.size(F.array_compact("is_content"))
    sample = (
        examples.select("text", "is_content")
        .filter((F.length("text") <= max_chars) & (n_labels == F.size("is_content")))
        .filter(n_labels == F.size(F.split("text", "\n")))
        .orderBy(F.xxhash64("text", "is_content"))
        .limit(max_examples)
        .collect()
    )
    if not sample:
        return PRIOR_MODEL
    stats = _LineStats(pa.array([row.text for row in sample]))
    labels = np.concatenate([row.is_content for row in sample])[
        stats.filled[stats.steps[:-1]]
    ]
    return PRIOR_MODEL.refitted(
        stats.features(), stats.chains, labels.astype(np.int64), penalty
    )
