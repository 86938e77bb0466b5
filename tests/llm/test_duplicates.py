"""Test fingerprints and near-duplicate clustering against brute-force pairwise comparison on synthetic texts."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from eventlearn.llm import jobs, jobs_sql
from eventlearn.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    match_fingerprints,
)
from eventlearn.llm.minhash import MinHash, hamming_distance
from eventlearn.llm.near_dedup import find_near_duplicates, pigeonhole_keys
from tests.helpers import assert_rows_equal, override_limits, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    expected_duplicate_clusters,
    apply_random_edits,
    make_random_text,
    run_sql,
    shingles,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def texts():
    """Return exact duplicates, variants above and below the threshold, an edit chain, a shared passage and two long texts."""
    rng = random.Random(1)
    frequent_text = make_random_text(rng, 200)
    passage = make_random_text(rng, 150)
    chain = [make_random_text(rng, 150)]
    long_text = make_random_text(rng, 30_000)
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        *[frequent_text] * 60,
        frequent_text.upper(),
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    corpus += [
        apply_random_edits(rng, frequent_text, rng.randint(1, 8)) for _ in range(60)
    ]
    corpus += [
        f"{passage} {make_random_text(rng, rng.randint(5, 90))}" for _ in range(40)
    ]
    corpus += [make_random_text(rng, 60) for _ in range(20)]
    return rng.sample(corpus, len(corpus))


def test_fingerprint_similarity_approximates_jaccard(spark):
    rng = random.Random(2)
    pairs = [
        (text, apply_random_edits(rng, text, n))
        for n in (0, 2, 10, 40, 300)
        for text in [make_random_text(rng, 300)]
    ]
    pairs_df = table(spark, pairs, "a string, b string").withColumns(
        {"x": fingerprint("a"), "y": fingerprint("b")}
    )
    for a, b, estimate in to_tuples(
        pairs_df.select("a", "b", fingerprint_similarity("x", "y"))
    ):
        left, right = shingles(a, 5), shingles(b, 5)
        assert estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.13 if left & right else 0
        )


def test_fingerprint_depends_only_on_full_normalized_text(spark):
    long_text = make_random_text(random.Random(3), 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two  words",
        long_text,
        long_text[: len(long_text) * 9 // 10],
    ]
    distinct_rows = set(
        to_tuples(documents(spark, texts * 3).select("text", fingerprint("text")))
    )
    by_text = dict(distinct_rows)
    assert len(distinct_rows) == len(texts) and {
        len(value) for value in by_text.values()
    } == {512}
    assert (
        by_text[None] == by_text[""] == by_text[" \t\r\n"]
        and by_text["two  words"] == by_text["Two\x0bWORDS"]
    )
    assert len(set(by_text.values())) == len(texts) - 3
    assert documents(spark, []).select(fingerprint("text")).collect() == []


@pytest.mark.parametrize(
    ("radius", "chunk_errors"), [(0, 0), (3, 0), (4, 1), (5, 1), (5, 2), (12, 1)]
)
def test_pigeonhole_keys_guarantee_match_within_radius(radius, chunk_errors):
    keys = pigeonhole_keys(12, radius, chunk_errors)
    assert all(
        any(set(errors).isdisjoint(key) for key in keys)
        for errors in combinations(range(12), radius)
    )


@pytest.mark.parametrize("bits", [2, 8, 16])
def test_radius_bounds_false_negative_rate_at_threshold(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    sides = [
        [
            " ".join(f"{pair}-{n}" for n in range(start, start + 90))
            for pair in range(2000)
        ]
        for start in (0, 10)
    ]
    distances = hamming_distance(
        *(minhash.sign(minhash.sets(pa.array(side))) for side in sides)
    )
    assert 0.01 < (distances > minhash.radius(0.8, 0.05)).mean() < 0.065
    assert distances.max() <= minhash.radius(0.8, 1e-5)


def test_band_join_matches_brute_force_clusters(spark, texts):
    assert_rows_equal(
        match_fingerprints(documents(spark, texts)).classes(),
        expected_duplicate_clusters(texts, 5, 80),
    )


def test_hamming_join_matches_brute_force_clusters_with_small_blocks_and_no_broadcast(
    spark, texts
):
    with override_limits(spark, broadcast_rows=5):
        result = find_near_duplicates(
            documents(spark, texts),
            shingle_words=3,
            similarity=0.85,
            block_documents=12,
        )
        assert_rows_equal(result.classes(), expected_duplicate_clusters(texts, 3, 85))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 2))
        for prefix, size in zip("aabb", (100, 85, 100, 84))
    ]
    result = find_near_duplicates(
        documents(spark, texts), shingle_words=3, similarity=0.85
    )
    assert_rows_equal(
        result.classes(),
        [(0, 100, 0, True), (1, 85, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (2, "A B"),
        (None, "c d"),
        (None, "e f"),
        (3, None),
        (3, None),
    ]
    docs = with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    result = find_near_duplicates(docs)
    expected_clusters = (
        [(1, 1, True)] * 3
        + [(2, 1, False), (None, 1, False), (None, None, True)]
        + [(3, 3, True)] * 2
    )
    assert_rows_equal(result.classes().drop("n_shingles"), expected_clusters)
    deduped_df = result.survivors()
    expected_rows = [(1, "a b"), (1, "c d"), (None, "e f"), (3, None), (3, None)]
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df,
        [(*row, *["kept"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected_rows],
    )


@pytest.mark.parametrize("find", [find_near_duplicates, match_fingerprints])
def test_empty_input_returns_no_clusters(spark, find):
    result = find(documents(spark, []))
    assert result.classes().isEmpty() and result.survivors().isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    assert_rows_equal(
        jobs.near_duplicates(spark, medium_dir),
        run_sql(medium_dir, jobs_sql.NEAR_DUPLICATES),
    )
