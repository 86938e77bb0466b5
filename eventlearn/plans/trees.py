"""Fit, store, inspect and apply correlation-split regression trees.

Training uses the samples that have a finite target and exactly ``width`` feature values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.operators.trees import preorder
from eventlearn.operators.trees.fit import grow_trees
from eventlearn.operators.trees.growth import TreeParams
from eventlearn.operators.trees.level import (
    NODE_FEATURE_KEYS,
    TreeLevel,
    assign_to_root,
    compute_feature_stats,
    is_valid_sample,
    compute_node_stats,
)
from eventlearn.operators.trees.predict import Forest
from eventlearn.operators.trees.sparse import grow_sparse_tree
from eventlearn.operators.trees.validation import compute_rmse_by_leaf_size
from eventlearn.plans import inputs
from eventlearn.sources import svmlight
from eventlearn.sources.folders import JobOutput, Scratch, scratch_scope
from eventlearn.sources.svmlight import FeatureLayout
from eventlearn.sources.tables import read_table

WIDTH = 10

_SEGMENT_ID = "try_cast(tree AS bigint) AS segment_id"
_MODEL_ID = "bigint(tree) AS model_id"


def _read_valid_samples(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return read_table(spark, data_dir, "regression_samples").where(
        is_valid_sample(width)
    )


def _segment_tree_name() -> Column:
    """Return the tree name for a row's segment. Rows with a null segment share a separate tree."""
    return F.expr("coalesce(string(segment_id), 'none')")


def _assign_segment_roots(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return assign_to_root(
        _read_valid_samples(spark, data_dir, width), _segment_tree_name()
    )


@scratch_scope()
def tree_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    leaf_size: int = 10,
    width: int = WIDTH,
) -> DataFrame:
    """Fit one tree without a depth limit and write it to the ``nodes`` table, numbered in preorder.

    Invalid samples are written to ``quarantine``, and the job fails if no valid samples remain.
    Refitting overwrites the stored tree.
    """
    output = JobOutput(spark, out_dir, overwrite=True)
    output.save(
        "quarantine",
        read_table(spark, data_dir, "regression_samples").where(
            ~is_valid_sample(width)
        ),
    )
    samples = _read_valid_samples(spark, data_dir, width)
    if samples.isEmpty():
        raise ValueError(f"No sample has a finite target and {width} readings")
    nodes = grow_trees(assign_to_root(samples, F.lit("")), TreeParams(leaf_size))
    return output.save(
        "nodes", preorder.number_nodes_preorder(nodes).drop("tree", "mean_y")
    )


def tree_fit_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    leaf_size: int = 10,
    width: int = WIDTH,
) -> DataFrame:
    """Fit and store the tree, then score every query point using the stored node table."""
    nodes = tree_fit(spark, data_dir, out_dir, leaf_size, width).withColumn(
        "tree", F.lit("")
    )
    points = read_table(spark, data_dir, "regression_points").selectExpr(
        "point_id", "features", "'' AS tree"
    )
    return Forest(nodes).predict(points).select("point_id", "prediction")


@scratch_scope()
def tree_fit_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    leaf_size: int = 10,
    max_depth: int = 8,
    width: int = WIDTH,
) -> DataFrame:
    """Fit a depth-limited tree using approximate medians and write it to ``nodes``.

    The approximation saves one pass per level. Counts and means are exact for the chosen splits.
    """
    roots = assign_to_root(_read_valid_samples(spark, data_dir, width), F.lit(""))
    nodes = grow_trees(roots, TreeParams(leaf_size, max_depth, approximate=True))
    return JobOutput(spark, out_dir, overwrite).save(
        "nodes", nodes.select("path", "feature", "threshold", "n", "mean_y")
    )


def tree_fit_per_segment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    leaf_size: int = 10,
    width: int = WIDTH,
) -> DataFrame:
    """Fit one tree per segment, write them all to ``nodes``, and score each point with its segment's tree.

    A point whose segment has no samples gets a null prediction.
    """
    nodes = JobOutput(spark, out_dir, overwrite).save(
        "nodes", tree_node_table(spark, data_dir, leaf_size, width)
    )
    points = read_table(spark, data_dir, "regression_points").withColumn(
        "tree", _segment_tree_name()
    )
    predictions = Forest(nodes.withColumn("tree", _segment_tree_name())).predict(
        points.drop("segment_id")
    )
    return predictions.select("point_id", "prediction")


def tree_fit_sparse(
    spark: SparkSession,
    data_dir: str,
    leaf_size: int = 10,
    max_depth: int = 5,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Fit a shallow tree on the sparse clinical examples and return its nodes with their mortality risks."""
    parsed = svmlight.parse_lines(
        inputs.read_svmlight_lines(spark, data_dir, "train"), layout
    )
    nodes = grow_sparse_tree(
        svmlight.examples(parsed, layout), layout.width, leaf_size, max_depth
    )
    return nodes.selectExpr(
        "path", f"feature + {layout.first_id} AS feature_id", "threshold", "n", "risk"
    )


def tree_leaf_size_validation(
    spark: SparkSession,
    data_dir: str,
    leaf_sizes: Sequence[int] = (5, 10, 50, 250),
    width: int = WIDTH,
) -> DataFrame:
    """Measure overfitting across leaf sizes by two-fold cross-validation on odd and even sample ids.

    ``fold`` identifies the held-out fold.
    """
    samples = _read_valid_samples(spark, data_dir, width).selectExpr(
        "* EXCEPT (segment_id)", "pmod(sample_id, 2) AS own_fold"
    )
    nodes = grow_trees(
        assign_to_root(samples, F.expr("string(1 - own_fold)")),
        TreeParams(min(leaf_sizes)),
    )
    node_table = Scratch(spark).save(preorder.number_nodes_preorder(nodes))
    samples_per_tree = samples.selectExpr("*", "explode(array('0', '1')) AS tree")
    eval_samples = samples_per_tree.withColumn(
        "held_out", F.expr("tree = string(own_fold)")
    )
    errors = compute_rmse_by_leaf_size(node_table, eval_samples, leaf_sizes)
    return errors.selectExpr(
        "leaf_size", "int(tree) AS fold", "n_leaves", "train_rmse", "test_rmse"
    )


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every query point with each stored tree, returning the prediction and the leaf reached."""
    points = read_table(spark, data_dir, "regression_points").select(
        "point_id", "features"
    )
    predictions = Forest(
        inputs.read_stored_trees(spark, data_dir)
    ).predict_with_each_tree(points)
    return predictions.selectExpr(_MODEL_ID, "point_id", "leaf_row_no", "prediction")


def tree_leaf_errors(
    spark: SparkSession, data_dir: str, width: int = WIDTH
) -> DataFrame:
    """Compute each stored tree's per-leaf RMSE on the samples. ``mean_y`` is the leaf's refitted value."""
    nodes = inputs.read_stored_trees(spark, data_dir)
    samples = _read_valid_samples(spark, data_dir, width).drop("segment_id")
    predictions = Forest(nodes).predict_with_each_tree(samples)
    leaf_stats = predictions.groupBy("tree", F.col("leaf_row_no").alias("row_no")).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(y) AS mean_y"),
        F.expr("sqrt(avg(pow(y - prediction, 2))) AS rmse"),
    )
    leaves = nodes.where("feature IS NULL").join(leaf_stats, ["tree", "row_no"], "left")
    return leaves.selectExpr(
        "model_id", "row_no", "coalesce(n, 0) AS n", "mean_y", "rmse"
    )


@scratch_scope()
def tree_node_paths(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Import the stored trees into ``nodes``, with the path, parent and leaf count of each reachable node."""
    nodes = preorder.with_leaf_counts(
        preorder.with_paths(inputs.read_stored_trees(spark, data_dir))
    )
    node_paths = nodes.selectExpr(
        _MODEL_ID,
        "row_no",
        "path",
        "length(path) AS depth",
        "parent_row_no",
        "n_leaves",
    )
    return JobOutput(spark, out_dir, overwrite).save("nodes", node_paths)


def tree_node_table(
    spark: SparkSession, data_dir: str, leaf_size: int = 10, width: int = WIDTH
) -> DataFrame:
    """Fit one tree per segment and return them all as one preorder node table, without storing it."""
    nodes = preorder.number_nodes_preorder(
        grow_trees(_assign_segment_roots(spark, data_dir, width), TreeParams(leaf_size))
    )
    return nodes.selectExpr(_SEGMENT_ID, "* EXCEPT (tree, mean_y)")


def tree_leaf_stats(
    spark: SparkSession, data_dir: str, leaf_size: int = 10, width: int = WIDTH
) -> DataFrame:
    """Tell for each segment whether its size or a constant target already makes it a leaf."""
    nodes = compute_node_stats(_assign_segment_roots(spark, data_dir, width))
    return nodes.selectExpr(
        _SEGMENT_ID, "n", "mean_y", f"n <= {leaf_size} OR constant_y AS is_leaf"
    )


def tree_correlations(
    spark: SparkSession, data_dir: str, width: int = WIDTH
) -> DataFrame:
    """Compute each feature's correlation with the target per segment, rounded to ten decimal places.

    The result is null if any feature value is not finite, or if the feature or the target is constant.
    """
    stats = compute_feature_stats(_assign_segment_roots(spark, data_dir, width))
    return stats.selectExpr(
        _SEGMENT_ID, "feature", "round(correlation, 10) AS correlation"
    )


def tree_rank_features(
    spark: SparkSession, data_dir: str, width: int = WIDTH
) -> DataFrame:
    """Rank each segment's features by absolute correlation with the target; nulls last, ties by feature index."""
    rank_window = Window.partitionBy("segment_id").orderBy(
        F.abs("correlation").desc_nulls_last(), "feature"
    )
    return tree_correlations(spark, data_dir, width).withColumn(
        "feature_rank", F.row_number().over(rank_window)
    )


def tree_medians(spark: SparkSession, data_dir: str, width: int = WIDTH) -> DataFrame:
    """Compute each feature's exact median per segment, and whether splitting on it gives two non-empty children."""
    level = TreeLevel(_assign_segment_roots(spark, data_dir, width))
    join_keys = [*NODE_FEATURE_KEYS, "n"]
    stats = Scratch(spark).save(
        compute_feature_stats(level.rows).select(*join_keys, "finite")
    )
    medians = stats.join(
        level.medians(stats.where("finite").select(join_keys)), join_keys, "left"
    )
    return medians.selectExpr(
        _SEGMENT_ID,
        "feature",
        "n",
        "median AS threshold",
        "n_left",
        "coalesce(n_left < n, false) AS can_split",
    )


def tree_best_split(
    spark: SparkSession, data_dir: str, leaf_size: int = 10, width: int = WIDTH
) -> DataFrame:
    """Grow one level for all segments at once, returning each segment's best split or the reason it is a leaf."""
    level = TreeLevel(_assign_segment_roots(spark, data_dir, width))
    split_decisions = Scratch(spark).save(level.decide(TreeParams(leaf_size)))
    child_stats = (
        level.route(split_decisions)
        .groupBy("tree")
        .agg(
            F.expr("count_if(path = 'L') AS n_left"),
            F.expr("avg(y) FILTER (WHERE path = 'L') AS left_mean"),
            F.expr("avg(y) FILTER (WHERE path = 'R') AS right_mean"),
        )
    )
    outcome = f"""CASE WHEN n <= {leaf_size} THEN 'small' WHEN constant_y THEN 'constant'
                       WHEN feature IS NULL THEN 'no_candidate' ELSE 'split' END AS outcome"""
    return split_decisions.join(child_stats, "tree", "left").selectExpr(
        _SEGMENT_ID,
        "n",
        "mean_y",
        outcome,
        "feature",
        "threshold",
        "n_left",
        "left_mean",
        "right_mean",
    )


def tree_route_rows(
    spark: SparkSession, data_dir: str, leaf_size: int = 10, width: int = WIDTH
) -> DataFrame:
    """Assign each sample to the left or right child of its segment's root, omitting segments that do not split."""
    level = TreeLevel(
        assign_to_root(
            _read_valid_samples(spark, data_dir, width),
            _segment_tree_name(),
            "sample_id",
        )
    )
    return level.route(level.decide(TreeParams(leaf_size))).selectExpr(
        "sample_id", _SEGMENT_ID, "path AS side"
    )
