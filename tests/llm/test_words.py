import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tasks import blocks
from eventlearn.llm.words import shingle_sets, split_words
from tests.llm import corpus

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x1caAbZ\0éÉ\xa0", max_size=40), max_size=8
)


def to_ragged(texts):
    return Ragged.of_texts(pa.array(["sliced off", *texts], pa.string())[1:])


@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    actual = split_words(to_ragged(texts))
    expected = [word for text in texts for word in corpus.words(text)]
    assert actual.hashes.sizes.tolist() == [len(corpus.words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(actual.hashes.values))
        == len(set(zip(expected, actual.hashes.values)))
    )
    assert actual.prefixes.tolist() == [
        int.from_bytes(word.encode()[:8].ljust(8, b"\0")) for word in expected
    ]


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_intersections_match_reference(texts, width):
    actual = shingle_sets(to_ragged(texts), width)
    expected = [corpus.shingles(text, width) for text in texts]
    for a, b in np.ndindex(len(texts), len(texts)):
        assert len(np.intersect1d(actual[a], actual[b], assume_unique=True)) == len(
            expected[a] & expected[b]
        )


def test_long_word_hash_depends_on_chunk_order():
    hashes = split_words(
        to_ragged(["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb"])
    ).hashes.values
    assert hashes[0] != hashes[1]


def test_blocks_are_bounded_and_never_split_a_text():
    texts = ["a" * 40, None, "", "b" * 500, *["c" * 30] * 20, *[""] * 300]
    text_blocks = [block.to_pylist() for block in blocks(pa.array(texts), 100)]
    assert sum(text_blocks, []) == texts
    assert all(
        sum(len(text or "") + 1 for text in block[:-1]) < 100 for block in text_blocks
    )
