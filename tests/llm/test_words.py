import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimladder.llm.tasks import slice_by_bytes
from claimladder.llm.words import Words
from tests.llm.brute_force import normalised_words, spaced_words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "B",
        "é",
        "É",
        "😀",
        "7",
        "_",
        ".",
        "\0",
        " ",
        "\n",
        "\v",
        "\x1c",
        " ",
        "longword",
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=8
)


@settings(max_examples=150, deadline=None, database=None)
@given(TEXTS)
def test_tokenisation_matches_reference_without_hash_collisions(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    for words, tokenise in [
        (Words.spaced(sliced), spaced_words),
        (Words.normalised(sliced), normalised_words),
    ]:
        tokens = [word.decode() for word in words.array().to_pylist()]
        assert [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ] == list(map(tokenise, texts))
        assert (
            len(set(tokens))
            == len(set(words.hashes))
            == len(set(zip(tokens, words.hashes)))
        )


def test_hash_depends_on_every_byte_of_long_word():
    words = ["w" * i + "x" + "w" * (99 - i) for i in range(100)] + [
        "w" * size for size in range(1, 101)
    ]
    assert len(np.unique(Words.spaced(pa.array(words)).hashes)) == len(words)


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["", "a" * 10, None, "b" * 500, "c" * 30, "d" * 30, ""])
    chunks = [texts[row_slice] for row_slice in slice_by_bytes(texts, 50)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts
