import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventlearn.llm import jobs
from eventlearn.llm.fitting import (
    fit_sigmoid,
    select_most_frequent,
    sample_examples,
    sigmoid,
)
from eventlearn.llm.quality import (
    fit_quality_model,
    fit_svm,
    ngram_indicators,
    quality_score,
)
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tables import read_table
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(rng, is_high_quality):
    return (
        make_random_text(rng, 40)
        if is_high_quality
        else " ".join(f"{word.upper()}!!" for word in make_random_text(rng, 40).split())
    )


def test_held_out_accuracy_and_no_label_leakage(spark, medium_dir, tmp_path):
    rows = jobs.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_records(medium_dir, "labels")
    }
    for quality, min_recall in ((0, 0.85), (1, 0.98)):
        is_correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean(is_correct) >= min_recall

    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    read_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, medium_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(jobs.quality_scores(spark, str(tmp_path)), rows)


def test_coordinate_descent_converges_to_projected_gradient_dual_bound():
    rng = np.random.default_rng(1)
    is_positive = rng.random(120) < 0.6
    indicators = rng.random((120, 30)) < np.where(
        is_positive[:, None], *rng.uniform(0.2, 0.6, (2, 30))
    )
    features = Ragged.of_lists(pa.array([np.flatnonzero(row) for row in indicators]))
    model = fit_svm(features, is_positive, np.arange(120), cost=1.0)
    sign = np.where(is_positive, 1, -1)

    pos_counts = 1 + indicators[is_positive].sum(0)
    neg_counts = 1 + indicators[~is_positive].sum(0)
    log_count_ratios = np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    assert model.ratios[:30] == pytest.approx(log_count_ratios, abs=1e-5)
    scaled = indicators * log_count_ratios
    signed = sign[:, None] * np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(120)]
    )
    kernel, duals = signed @ signed.T, np.zeros(120)
    for _ in range(20_000):
        duals = np.clip(duals + (1 - kernel @ duals) / 240, 0, 1)
    hinge_loss = np.maximum(1 - sign * model.margins(features), 0).sum()
    objective = (model.weights @ model.weights + model.bias**2) / 2 + hinge_loss
    assert objective == pytest.approx(
        duals.sum() - duals @ kernel @ duals / 2, rel=0.01
    )


def test_ngram_features_are_binary_and_do_not_cross_documents():
    texts = ["a b c d " * 2, "a b c d " * 50, "", "x", "x"]
    features = ngram_indicators(Ragged.of_texts(pa.array(texts))).to_lists().to_pylist()
    assert (
        features[0] == features[1] and features[2] == [] and features[3] == features[4]
    )


def test_handles_edge_case_texts_invalid_labels_duplicate_rows_and_conflicting_columns(
    spark,
):
    rng = random.Random(2)
    docs = documents(
        spark, [*(make_synthetic_text(rng, n % 2) for n in range(60)), *EDGE_CASE_TEXTS]
    )
    labels = [(n, n % 2) for n in range(64)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    model = fit_quality_model(
        *map(
            with_clashing_columns,
            (docs.union(docs), table(spark, labels, LABELS_SCHEMA)),
        )
    )
    eval_texts = [
        make_synthetic_text(rng, False),
        make_synthetic_text(rng, True),
        make_random_text(rng, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = documents(spark, eval_texts).select(
        "doc_id", quality_score(spark, "text", model)
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert scores[0] < 0.3 and scores[1] > 0.7 and scores[3:6] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs = documents(spark, ["some words", "other words"])
    score = quality_score(
        spark, "text", fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert_rows_equal(docs.select(score), [(expected,)] * 2)
    assert documents(spark, []).select(score).collect() == []


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    rows = [(n % 150, n % 2, f"text {n:04}") for n in range(300)] * 2
    df, repartitioned_df = (
        table(spark, rows, "id long, label int, text string", num_partitions)
        for num_partitions in (1, 5)
    )
    assert sample_examples(df, 40, 10_000).count() == 40
    byte_limited_sample = sample_examples(df, 40, 95).collect()
    assert len(byte_limited_sample) == 10
    assert_rows_equal(sample_examples(repartitioned_df, 40, 95), byte_limited_sample)


def test_select_most_frequent_fills_budget_in_descending_frequency_order(spark):
    counts_df = spark.range(1, 2001).selectExpr("id", "2000 div id AS n", "2 AS size")
    selected_ids = set(
        select_most_frequent(counts_df, "n", 1500, cost="size")["id"].to_pylist()
    )
    assert (
        set(range(1, 667)) <= selected_ids <= set(range(1, 1001))
        and 730 <= len(selected_ids) <= 750
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < sigmoid(3 * scores - 1)
    assert fit_sigmoid(scores, is_positive, np.ones(20_000)) == pytest.approx(
        (3, -1), abs=0.15
    )
