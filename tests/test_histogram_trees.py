"""Compare the sparse decision tree and boosting with recursive reference implementations on dense rows."""

import json
import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import SparseVector

from eventlearn.operators.classifiers import positive_score
from eventlearn.operators.histogram_trees import HistogramTrees


def compute_leaf_values(x, residuals, depth, leaf_value_fn):
    """Grow a tree that minimizes squared error at every split, and return ``leaf_value_fn`` of each row's leaf."""

    def grow_tree(rows, depth):
        def compute_split_error(left_mask):
            return sum(
                residuals[child_rows].var() * len(child_rows)
                for child_rows in (rows[left_mask], rows[~left_mask])
            )

        splits = (
            [
                column <= threshold
                for column in x[rows].T
                for threshold in np.unique(column)[:-1]
            ]
            if depth
            else []
        )
        left_mask = min(
            splits, key=lambda mask: round(compute_split_error(mask), 9), default=None
        )
        if (
            left_mask is None
            or compute_split_error(left_mask) > residuals[rows].var() * len(rows) - 1e-9
        ):
            leaf_values[rows] = leaf_value_fn(rows)
        else:
            grow_tree(rows[left_mask], depth - 1)
            grow_tree(rows[~left_mask], depth - 1)

    leaf_values = np.zeros(len(x))
    grow_tree(np.arange(len(x)), depth)
    return leaf_values


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(1)
    x = rng.choice([-2.0, -1.0, 0.5, 3.0], (900, 8)) * (
        rng.random((900, 8)) < [0, *[0.3] * 6, 1]
    )
    x[:9] = 0
    return x, (
        rng.random(900) < 1 / (1 + np.exp(x[:, 1] - abs(x[:, 2]) + x[:, 3] * x[:, 7]))
    ).astype(int)


def fit_and_predict_probabilities(spark, estimator, x, y):
    """Fit the estimator and return positive-class probabilities. Every third input vector stores explicit zeros."""
    vectors = [
        SparseVector(8, {i: v for i, v in enumerate(row) if v or n % 3 == 0})
        for n, row in enumerate(x)
    ]
    examples_df = spark.createDataFrame(
        zip(range(len(y)), y.tolist(), vectors), ["n", "label", "features"]
    ).repartition(3)
    scored_df = (
        estimator.fit(examples_df)
        .transform(examples_df)
        .select("n", positive_score("probability"))
    )
    return [probability for _, probability in sorted(scored_df.collect())]


def test_tree_matches_greedy_gini_tree(spark, data):
    x, y = data
    expected = compute_leaf_values(x, y, 4, lambda rows: y[rows].mean())
    assert fit_and_predict_probabilities(
        spark, HistogramTrees(depth=4), x, y
    ) == pytest.approx(expected)


def test_boosting_takes_damped_newton_steps(spark, data):
    x, y = data
    margins = np.full(len(y), np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    for _ in range(12):
        p = 1 / (1 + np.exp(-margins))
        margins += 0.3 * compute_leaf_values(
            x,
            y - p,
            2,
            lambda rows: (y - p)[rows].sum() / ((p * (1 - p))[rows].sum() + 1),
        )
    assert fit_and_predict_probabilities(
        spark, HistogramTrees(2, 12, 0.3), x, y
    ) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_tree_predicts_base_rate_when_no_split_exists(spark):
    assert fit_and_predict_probabilities(
        spark, HistogramTrees(depth=3), np.zeros((2, 8)), np.array([0, 1])
    ) == [0.5, 0.5]


def test_fit_is_independent_of_partition_count_and_collects_only_splits(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    x = np.tile(rng.choice([-1.0, 2.0], (600, 150)) * (rng.random((600, 150)) < 0.3), 2)
    y = (x[:, 3] - x[:, 140] + rng.normal(size=600) > 0).astype(int)
    rows = [
        (n, int(y[n]), SparseVector(300, {i: v for i, v in enumerate(row) if v}))
        for n, row in enumerate(x)
    ]
    examples_df = spark.createDataFrame(rows, ["n", "label", "features"])

    def fit_trees(n_partitions):
        model = HistogramTrees(3, 2, 0.3).fit(examples_df.repartition(n_partitions))
        return zip(*json.loads(model.getOrDefault(model.trees)))

    def collect_and_record_size(rdd):
        results = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(results)))
        return results

    (expected_values, expected_splits), result_sizes, original_collect = (
        fit_trees(1),
        [],
        RDD.collect,
    )
    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    values, splits = fit_trees(9)
    assert splits == expected_splits
    assert np.array(values) == pytest.approx(np.array(expected_values))
    assert 0 < max(result_sizes) < 5_000
