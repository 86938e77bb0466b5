import math
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from eventlearn.operators.trees.estimator import (
    CorrelationTreeModel,
    CorrelationTreeRegressor,
)
from eventlearn.operators.trees.fit import grow_trees
from eventlearn.operators.trees.growth import TreeParams
from eventlearn.operators.trees.level import TreeLevel, compute_feature_stats
from eventlearn.operators.trees.subtree import grow_subtree
from eventlearn.plans import trees
from eventlearn.plans.models_sql import SVMLIGHT_READ
from tests import brute_force
from tests.helpers import (
    read_arrow_table,
    assert_rows_equal,
    override_limits,
    read_records,
    run_sql,
    to_tuples,
    write_tables,
)

NAN = float("nan")
JUST_ABOVE_ONE = math.nextafter(1.0, 2.0)
NEXT_DOUBLE = math.nextafter(JUST_ABOVE_ONE, 2.0)

# Each case holds two feature columns, the targets, and the hand-computed root split (feature, threshold) and leaf values.
WORKED_EXAMPLES = {
    "plain": ([1, 2, 3, 4], [5, 3, 6, 4], [1, 1, 5, 7], (0, 2.5), [1, 6]),
    "negative correlation": (
        [4, 3, 2, 1],
        [5, 3, 6, 4],
        [1, 1, 5, 7],
        (0, 2.5),
        [6, 1],
    ),
    "median is the maximum": (
        [0, 1, 1, 1],
        [1, 3, 2, 4],
        [0, 10, 10, 10],
        (1, 2.5),
        [5, 10],
    ),
    "constant feature": (
        [7, 7, 7, 7],
        [1, 2, 3, 4],
        [1, 2, 3, 4],
        (1, 2.5),
        [1.5, 3.5],
    ),
    "tie": ([1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4], (0, 2.5), [1.5, 3.5]),
    "missing reading": ([1, 2, 3, NAN], [1, 3, 2, 4], [1, 2, 3, 4], (1, 2.5), [2, 3]),
    "no candidate": ([1, 1, 1], [1, 1, 1], [1, 2, 6], (None, None), [3]),
    "constant target": ([1, 2, 3], [3, 1, 2], [4, 4, 4], (None, None), [4]),
    "neighbouring doubles": (
        [JUST_ABOVE_ONE, NEXT_DOUBLE] * 2,
        [0] * 4,
        [1, 2, 1, 2],
        (0, JUST_ABOVE_ONE),
        [1, 2],
    ),
}


@pytest.fixture(scope="module")
def samples(awkward_dir):
    return brute_force.filter_valid_samples(
        read_records(awkward_dir, "regression_samples")
    )


@pytest.mark.parametrize("subtree_rows", [1, 100], ids=["distributed", "in one task"])
def test_worked_examples(spark, subtree_rows):
    rows = [
        (name, "", [float(a), float(b)], float(y))
        for name, (feature_a, feature_b, targets, *_) in WORKED_EXAMPLES.items()
        for a, b, y in zip(feature_a, feature_b, targets)
    ]
    samples_df = spark.createDataFrame(
        rows, "tree string, path string, features array<double>, y double"
    )
    nodes = (
        grow_trees(samples_df, TreeParams(leaf_size=2), subtree_rows)
        .orderBy("path")
        .collect()
    )
    for name, (*_, expected_split, expected_leaves) in WORKED_EXAMPLES.items():
        tree_nodes = [node for node in nodes if node.tree == name]
        assert (tree_nodes[0].feature, tree_nodes[0].threshold) == expected_split, name
        assert [
            node.mean_y for node in tree_nodes if node.feature is None
        ] == expected_leaves, name


FEATURE_VECTOR_STRATEGY = st.lists(
    st.sampled_from([-2.0, -0.0, 0.0, 0.5, 1.0, 3.0, 8.0]), min_size=3, max_size=3
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(FEATURE_VECTOR_STRATEGY, st.integers(0, 5)), min_size=1, max_size=40
    ),
    st.integers(1, 4),
)
def test_subtree_matches_brute_force_with_ties(rows, leaf_size):
    samples = [{"tree": "t", "path": "", "features": x, "y": float(y)} for x, y in rows]
    actual = grow_subtree(pa.Table.from_pylist(samples), TreeParams(leaf_size))
    assert_rows_equal(
        actual,
        [
            ("t", path, *node)
            for path, node in brute_force.tree(samples, leaf_size).items()
        ],
    )


def test_fit_and_predict_on_sample_tables(spark, medium_dir, tmp_path):
    expected = brute_force.tree(
        brute_force.filter_valid_samples(read_records(medium_dir, "regression_samples"))
    )
    points = read_records(medium_dir, "regression_points")
    predictions_df = trees.tree_fit_predict(spark, medium_dir, str(tmp_path))
    assert_rows_equal(
        predictions_df,
        [(p["point_id"], brute_force.predict(expected, p["features"])) for p in points],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/nodes"), brute_force.to_preorder_rows(expected)
    )


def test_fit_matches_brute_force_when_nodes_exceed_task_row_limit(
    spark, awkward_dir, samples, monkeypatch
):
    monkeypatch.setattr("eventlearn.operators.trees.fit.REGROUP_EVERY", 2)
    with override_limits(spark, rows_per_task=60, broadcast_rows=8):
        assert_rows_equal(
            trees.tree_fit(spark, awkward_dir),
            brute_force.to_preorder_rows(brute_force.tree(samples)),
        )


def test_sketch_based_medians_are_exact_on_sorted_and_skewed_features(spark):
    features_expr = "array(id, exp(id / 200D), id % 2, IF(id % 100 < 49, -id, 7), hash(id) / 1e3) AS features"
    df = spark.range(0, 120_001, 1, 16).selectExpr(
        "string(id % 3 = 0) AS tree", "'' AS path", features_expr, "0D AS y"
    )
    with override_limits(spark, rows_per_task=1000):
        actual_df = TreeLevel(df).medians(
            compute_feature_stats(df).select("tree", "path", "feature", "n")
        )
    expected_df = (
        df.selectExpr("tree", "posexplode(features)")
        .groupBy("tree", "pos")
        .agg({"col": "median"})
    )
    assert_rows_equal(
        actual_df.select("tree", "feature", "median"), expected_df, tolerance=1e-15
    )


def test_refit_overwrites_tree_and_quarantines_invalid_rows(
    spark, awkward_dir, samples, tmp_path
):
    trees.tree_fit(spark, awkward_dir, str(tmp_path), leaf_size=200)
    trees.tree_fit(spark, awkward_dir, str(tmp_path), leaf_size=1000)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/nodes"),
        brute_force.to_preorder_rows(brute_force.tree(samples, 1000)),
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 7


def test_fit_raises_without_valid_samples(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, regression_samples=[(1, 1, [1.0], 1.0), (2, 1, [1.0] * 10, NAN)]
    )
    with pytest.raises(ValueError, match="No sample"):
        trees.tree_fit(spark, data_dir)


def test_fits_one_tree_per_segment(spark, awkward_dir, samples, tmp_path):
    samples_by_segment = defaultdict(list)
    for sample in samples:
        samples_by_segment[sample["segment_id"]].append(sample)
    trees_by_segment = {
        segment: brute_force.tree(rows) for segment, rows in samples_by_segment.items()
    }
    expected_predictions = [
        (
            point_id,
            (
                brute_force.predict(trees_by_segment[segment], features)
                if segment in trees_by_segment
                else None
            ),
        )
        for point_id, segment, features in to_tuples(
            read_arrow_table(awkward_dir, "regression_points")
        )
    ]
    assert_rows_equal(
        trees.tree_fit_per_segment(spark, awkward_dir, str(tmp_path)),
        expected_predictions,
    )
    expected_nodes = [
        (segment, *row)
        for segment, nodes in trees_by_segment.items()
        for row in brute_force.to_preorder_rows(nodes)
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/nodes"), expected_nodes)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approximate_tree_splits_best_feature_near_median(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    nodes = {
        path: rest for path, *rest in to_tuples(trees.tree_fit_approx(spark, data_dir))
    }
    stack = [
        (
            "",
            brute_force.filter_valid_samples(
                read_records(data_dir, "regression_samples")
            ),
        )
    ]
    while stack:
        path, rows = stack.pop()
        feature, threshold, n, mean_y = nodes.pop(path)
        assert (n, mean_y) == (
            len(rows),
            pytest.approx(statistics.fmean(row["y"] for row in rows)),
        )
        assert feature == (
            brute_force.best_feature(rows) if n > 10 and len(path) < 8 else None
        )
        if feature is not None:
            sorted_values = sorted(row["features"][feature] for row in rows)
            ranks = [
                rank
                for rank, value in enumerate(sorted_values, 1)
                if value == threshold
            ]
            assert threshold < sorted_values[-1] and any(
                abs(rank - n / 2) <= 0.01 * n + 1 for rank in ranks
            )
            stack.append(
                (
                    path + "L",
                    [row for row in rows if row["features"][feature] <= threshold],
                )
            )
            stack.append(
                (
                    path + "R",
                    [row for row in rows if row["features"][feature] > threshold],
                )
            )
    assert not nodes


def test_approximate_tree_is_independent_of_task_row_limit(spark, medium_dir):
    baseline_df = trees.tree_fit_approx(spark, medium_dir, max_depth=4)
    with override_limits(spark, rows_per_task=1000):
        assert_rows_equal(
            trees.tree_fit_approx(spark, medium_dir, max_depth=4), baseline_df
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_sparse_tree_matches_dense_tree(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y = brute_force.to_dense(
        run_sql(data_dir, f"FROM ({SVMLIGHT_READ}) WHERE dataset = 'train'").to_pylist()
    )
    dense_tree = brute_force.tree(
        [{"features": row, "y": label} for row, label in zip(x.tolist(), y.tolist())],
        max_depth=5,
    )
    expected = [
        (path, None if feature is None else feature + 1, threshold, n, risk)
        for path, (n, risk, feature, threshold) in dense_tree.items()
    ]
    assert_rows_equal(trees.tree_fit_sparse(spark, data_dir), expected)


def test_pruning_matches_refitting_for_each_leaf_size(spark, awkward_dir, samples):
    def rmse(nodes, rows):
        return math.sqrt(
            statistics.fmean(
                (r["y"] - brute_force.predict(nodes, r["features"])) ** 2 for r in rows
            )
        )

    expected = []
    for fold in (0, 1):
        train, test = (
            [s for s in samples if s["sample_id"] % 2 == parity]
            for parity in (1 - fold, fold)
        )
        for leaf_size in (5, 10, 50, 250):
            nodes = brute_force.tree(train, leaf_size)
            expected.append(
                (
                    leaf_size,
                    fold,
                    (len(nodes) + 1) // 2,
                    rmse(nodes, train),
                    rmse(nodes, test),
                )
            )
    assert_rows_equal(trees.tree_leaf_size_validation(spark, awkward_dir), expected)


def test_cross_validation_with_empty_fold(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, regression_samples=[(2, 1, [1.0] * 10, 1.0), (4, 1, [2.0] * 10, 3.0)]
    )
    assert_rows_equal(
        trees.tree_leaf_size_validation(spark, data_dir, leaf_sizes=[5]),
        [(5, 1, 1, 1.0, None)],
    )


def test_estimator_fits_in_pipeline_and_model_reloads_from_node_table(spark, tmp_path):
    train_df = spark.createDataFrame(
        zip(*WORKED_EXAMPLES["plain"][:3]), "a int, b int, target int"
    )
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    regressor = CorrelationTreeRegressor(
        leafSize=2, labelCol="target", predictionCol="estimate"
    )
    pipeline_model = Pipeline(stages=[assembler, regressor]).fit(train_df)
    predictions = pipeline_model.transform(train_df).collect()
    assert [(row.features[0], row.estimate) for row in predictions] == [
        (1, 1),
        (2, 1),
        (3, 6),
        (4, 6),
    ]

    pipeline_model.stages[-1].nodes.write.parquet(f"{tmp_path}/nodes")
    reloaded_model = CorrelationTreeModel(spark.read.parquet(f"{tmp_path}/nodes"))
    points_df = spark.createDataFrame(
        [([2.5, 0.0],), ([2.6, 0.0],), ([NAN, 0.0],), (None,)], "features array<double>"
    )
    assert [
        row.prediction for row in reloaded_model.transform(points_df).collect()
    ] == [1, 6, 6, 6]
    with pytest.raises(ValueError, match="same number of features"):
        CorrelationTreeRegressor().fit(points_df.selectExpr("features", "1 AS label"))
