import math
import random
import zlib
from collections import Counter

import pytest

from eventlearn.llm import jobs
from eventlearn.llm.language_model import score_texts, train_language_model
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_clashing_columns,
    words,
)

CYCLE_WORDS = [f"{letter}word" for letter in "qwertyuiopasdfgh"]


def unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    smoothed_total = counts.total() + len(counts) + 1
    for text in texts:
        freqs = [counts[token] for token in [*words(text), None]]
        yield len(freqs), sum(n > 0 for n in freqs), sum(
            math.log10((n + 1) / smoothed_total) for n in freqs
        )


def scores(spark, model, texts):
    return [
        row.score
        for row in score_texts(documents(spark, texts), model).sort("doc_id").collect()
    ]


def test_job_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_records(medium_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    n_train_tokens = sum(len(words(text)) + 1 for text in train_texts)
    rows = jobs.language_model_scores(spark, medium_dir).collect()
    expected = zip(held_out.items(), unigram_scores(train_texts, texts.values()))
    assert_rows_equal(
        [row[:-1] for row in rows],
        [
            (*doc, n, n_known, n_train_tokens, base_score)
            for doc, (n, n_known, base_score) in expected
        ],
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.25
    )


def test_joined_token_counts_handle_edge_case_texts_duplicates_and_conflicting_columns(
    spark,
):
    rng = random.Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 60_000),
        *(make_random_text(rng, 50) for _ in range(30)),
    ]
    model = train_language_model(
        with_clashing_columns(documents(spark, train_texts)),
        common_tokens=20,
        hash_bits=9,
    )
    texts = [*train_texts, "never seen one"]
    scored_df = score_texts(
        with_clashing_columns(documents(spark, texts).drop("doc_id")), model
    )
    assert scored_df.columns == [
        *CONFLICTING_COLUMN_NAMES,
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    assert_rows_equal(
        scored_df.select("n_tokens", "n_known", "base_score"),
        unigram_scores(train_texts, texts),
    )
    assert scored_df.where("score < 0 AND score > -20 * n_tokens").count() == len(texts)


def test_learns_word_order_from_skip_grams(spark):
    rng = random.Random(2)

    def make_cyclic_text(step):
        start = rng.randrange(len(CYCLE_WORDS))
        return " ".join(
            f"{CYCLE_WORDS[(start + step * n) % len(CYCLE_WORDS)]} {rng.randrange(3000)}"
            for n in range(50)
        )

    model = train_language_model(
        documents(spark, [make_cyclic_text(1) for _ in range(400)])
    )
    forward_score, reverse_score = scores(
        spark, model, [make_cyclic_text(1), make_cyclic_text(-1)]
    )
    assert forward_score > reverse_score + 50


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(3)
    model = train_language_model(
        documents(spark, rng.choices(["", "a", "b", "a b", "b b a"], k=3000))
    )
    texts = [
        " ".join(f"{n:b}"[1:].translate({48: "a", 49: "b"})) for n in range(1, 2**10)
    ]
    assert 0.99 < sum(10**score for score in scores(spark, model, texts)) <= 1 + 1e-6


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []), hash_bits=9)
    assert score_texts(documents(spark, []), model).isEmpty()
    scored_row = score_texts(documents(spark, ["a b"]), model).first()
    assert scored_row[1:] == (3, 0, 0, pytest.approx(0, abs=1e-5))
