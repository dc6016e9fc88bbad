"""Small corpora for testing. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "_row",
        "RESULT",
        "edit",
        "lines",
        "dropped",
        "block",
        "others",
        "hits",
        "more",
        "segment",
        "draw",
    ),
    *(
        "item",
        "path",
        "spread",
        "digest",
        "content",
        "payload",
        "_salt",
        "_salts",
        "a.b",
        "two words",
    ),
)


def generate_text(
    seed: int, n_words: int, vocab_size: int = 5000, line_words: int = 40
) -> str:
    """Generate synthetic sentences with frequent stop words, as in natural language."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel or ni é po dra su wen il ba ço te".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "it", "was", "for"])
        word_id = rng.randrange(vocab_size)
        return "".join(
            syllables[word_id // len(syllables) ** i % len(syllables)] for i in range(3)
        )

    words = [generate_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def generate_templated_pages(
    n_pages: int, n_slots: int = 10, n_values: int = 6
) -> list[str]:
    """Generate pages from one template with a randomly filled slot every 30 words, simulating product pages."""
    rng = random.Random(n_pages)
    words = generate_text(77, 30 * n_slots).split()
    pages = []
    for _ in range(n_pages):
        words[15::30] = [
            f"slot{slot}value{rng.randrange(n_values)}" for slot in range(n_slots)
        ]
        pages.append(" ".join(words))
    return pages


def build_edge_case_documents() -> list[Document]:
    """Build a few ordinary documents plus nulls, empty and very long texts, duplicate ids and duplicate rows."""
    shared_text = generate_text(1, 60)
    return [
        *[
            (1, shared_text),
            (1, shared_text),
            (2, shared_text),
            (None, shared_text),
            (None, shared_text),
            (-5, f"{generate_text(2, 30)}\n{shared_text}"),
        ],
        *[
            (3, generate_text(3, 50)),
            (3, generate_text(4, 50)),
            (None, generate_text(5, 50)),
            (2**62, f"{shared_text}\r\n{generate_text(6, 25)}"),
        ],
        *[
            (10, None),
            (10, None),
            (None, None),
            (11, ""),
            (12, " \t\n\r\n"),
            (13, "\n"),
            (14, "One"),
            (15, "?!"),
        ],
        (16, "İstanbul ǅ 𝔘𝔫𝔦 😀  no break  \x00 nul \x1c sep Kelvin K"),
        (17, f"{generate_text(7, 60_000)}\n{shared_text}"),
        (18, "w" * 300_000 + " tail"),
        (19, "ha " * 30_000),
        (20, "One line that comes very often\n" * 5_000),
    ]


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Create a DataFrame with an integer id column followed by string columns."""
    schema = pa.schema(
        {name: pa.string() if i else pa.int64() for i, name in enumerate(columns)}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    typed_columns = {
        "nothing": F.lit(None).cast("int"),
        "tags": F.expr("map('k', 1)"),
        "seen": F.expr("TIMESTAMP'2020-01-02'"),
    }
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS} | typed_columns
    )


def assert_columns_preserved(result: Sequence) -> None:
    assert result
    for row in result:
        assert [row[name] for name in CONFLICTING_COLUMNS] == list(CONFLICTING_COLUMNS)
        assert (row.nothing, row.tags, row.seen.year) == (None, {"k": 1}, 2020)


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    """Return the selected columns as a multiset of tuples for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def read_sample_documents(folder: str) -> list[Document]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
