"""Token counts, ids and decoded texts must match the ``tokenizers`` library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlearn.llm import jobs
from eventlearn.llm.bpe import BpeCodec, ChunkEncoder
from eventlearn.llm.pieces import prefix_scan
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.token_counts import TokenCounter, count_tokens
from eventlearn.llm.vocabulary import Vocabulary
from tests.helpers import assert_rows_equal, read_records, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    table,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" ''strelvd1!=\n\t\x1c\x85\xa0é٣😀",
    "  ",
    "the",
    "aaaa",
    "日本",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]
TEXTS = st.lists(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=10,
)
LONG_RUNS = [
    "a" * 20_001,
    " " + "=" * 9000,
    "ab" * 5000,
    " " * 3000 + "x",
    "'s" * 900,
    "!" + "'s" * 900,
    "7" * 4000,
]


def to_ragged(texts):
    return Ragged.of_texts(pa.array(texts, pa.string()))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary, max_transitions=3_000)


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return [ChunkEncoder(vocabulary, chunk_bytes) for chunk_bytes in (2, 8, 64)]


@given(st.lists(st.text("abc", max_size=2), max_size=40))
def test_prefix_scan_preserves_operand_order(items):
    assert prefix_scan(np.array(items, object), np.add).tolist() == [
        "".join(items[: n + 1]) for n in range(len(items))
    ]


@settings(deadline=None)
@given(TEXTS)
def test_token_counts_match_library(counter, library_ids, texts):
    assert counter.count(to_ragged(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_token_ids_match_library_across_chunk_sizes(encoders, library_ids, texts):
    for encoder in encoders:
        ids = encoder.encode(to_ragged(texts))
        assert ids.to_lists().to_pylist() == [library_ids(text) for text in texts]
        assert encoder.decode(ids).to_pylist() == texts


def test_pretokens_spanning_many_chunks(counter, encoders, library_ids):
    texts = [*LONG_RUNS, make_random_text(random.Random(1), 3_000).replace(" ", "")]
    expected = [library_ids(text) for text in texts]
    assert counter.count(to_ragged(texts)).tolist() == [len(ids) for ids in expected]
    assert all(
        encoder.encode(to_ragged(texts)).to_lists().to_pylist() == expected
        for encoder in encoders
    )


def test_long_texts_are_tokenized_in_blocks(
    counter, encoders, library_ids, monkeypatch
):
    for module in ("bpe", "token_counts"):
        monkeypatch.setattr(f"eventlearn.llm.{module}._BLOCK_BYTES", 50)
    rng = random.Random(5)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n)) for n in (3000, 0, 5, 2000)]
    expected = [library_ids(text) for text in texts]
    assert counter.count(to_ragged(texts)).tolist() == [len(ids) for ids in expected]
    assert encoders[1].encode(to_ragged(texts)).to_lists().to_pylist() == expected


def test_shifted_passage_reuses_cached_chunks(vocabulary, library_ids, monkeypatch):
    rng = random.Random(2)
    encoder = ChunkEncoder(vocabulary)
    passage = make_random_text(rng, 3_000)
    chunks = encoder.chunks(to_ragged([passage]))
    encoder.remember(chunks.to_binary(), encoder.encode_apart(chunks).to_lists())
    original_encode = encoder.encode_apart
    byte_counts = []
    monkeypatch.setattr(
        encoder,
        "encode_apart",
        lambda texts: byte_counts.append(len(texts.values)) or original_encode(texts),
    )
    text = f"{make_random_text(rng, 33)} {passage} {make_random_text(rng, 10)}"
    assert encoder.encode(to_ragged([text])).values.tolist() == library_ids(text)
    assert sum(byte_counts) < len(text) / 4


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(
    spark, vocabulary, library_ids
):
    rng = random.Random(3)
    passage = make_random_text(rng, 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 400_000),
        *(f"{make_random_text(rng, n)} {passage}" for n in range(9)),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    codec = BpeCodec(docs_df, vocabulary)
    assert codec.n_shared_chunks > 5
    encoded_df = docs_df.select(
        "doc_id",
        count_tokens(spark, "text", vocabulary),
        codec.encode("text").alias("ids"),
    )
    expected = [
        (doc_id, len(ids), ids, text or "")
        for doc_id, text in enumerate(texts)
        for ids in [library_ids(text)]
    ]
    assert (
        sorted(to_tuples(encoded_df.withColumn("decoded", codec.decode("ids"))))
        == expected
    )


def test_decodes_arbitrary_and_invalid_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(4)
    id_lists = [[rng.randrange(400) for _ in range(12)] for _ in range(50)] + [
        [50256, 99_999, 64],
        [],
    ]
    ids_df = table(
        spark, [(ids,) for ids in [*id_lists, None, [None, 64, -1]]], "ids array<int>"
    )
    decoded_df = ids_df.select(
        "ids", BpeCodec(documents(spark, []), vocabulary).decode("ids")
    )
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    assert_rows_equal(decoded_df, [*expected, (None, ""), ([None, 64, -1], "a")])


def test_handles_invalid_utf8_and_empty_input(spark, vocabulary, library_ids):
    # Deliberately invalid UTF-8.
    corrupt_df = spark.range(1).selectExpr("string(X'61FF62C3') AS text")
    columns = count_tokens(spark, "text", vocabulary), BpeCodec(
        corrupt_df, vocabulary
    ).encode("text")
    expected = library_ids("a�b�")
    assert to_tuples(corrupt_df.select(*columns)) == [(len(expected), expected)]
    assert documents(spark, []).select(*columns).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_jobs_match_library(spark, small_dir, library_ids):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [
        (doc["doc_id"], doc["text"], library_ids(doc["text"]))
        for doc in read_records(small_dir, "documents")
    ]
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in docs
    ]
    assert_rows_equal(jobs.token_counts(spark, small_dir), counts)
    digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in docs
    ]
    assert_rows_equal(jobs.bpe_round_trip(spark, small_dir), digests)
