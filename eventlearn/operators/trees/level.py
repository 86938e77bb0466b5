"""Split all nodes at the same depth at once, using aggregations and joins.

A large node's rows are never shuffled to a single task. They are joined to a small lookup table of node
parameters, and only partial aggregates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.functions.sizes import estimate_broadcast_size, narrow_rows
from eventlearn.functions.statistics import correlation
from eventlearn.functions.values import finite_or_null, is_finite
from eventlearn.operators.ordered import weighted_median
from eventlearn.operators.skew import skew_aware_join
from eventlearn.operators.trees.growth import NODE_KEYS, TIE_TOLERANCE, TreeParams
from eventlearn.settings import ROWS_PER_TASK
from eventlearn.sources.folders import Scratch

NODE_FEATURE_KEYS = [*NODE_KEYS, "feature"]

# The quantile sketch has a rank error of at most 0.1%, so these two percentiles bound the middle values.
_MEDIAN_BOUNDS_EXPR = "percentile_approx(x, array(0.496D, 0.504D), 1000)"
_MASK_OUT_OF_BOUNDS_EXPR = "CASE WHEN x < bracket[0] THEN double('-inf') WHEN x > bracket[1] THEN double('inf') ELSE x END"


def is_valid_sample(n_features: int) -> Column:
    """Return whether a sample has a finite target and exactly ``n_features`` feature values."""
    return is_finite("y") & F.expr(f"size(features) <=> {n_features}")


def assign_to_root(
    samples: DataFrame, tree: Column, *passthrough_cols: str
) -> DataFrame:
    """Assign each sample to the root of the tree identified by ``tree``, a non-null string column."""
    return samples.select(
        tree.alias("tree"), F.lit("").alias("path"), "features", "y", *passthrough_cols
    )


def compute_node_stats(rows: DataFrame) -> DataFrame:
    """Compute each node's row count ``n``, mean target ``mean_y`` and ``constant_y`` flag."""
    return rows.groupBy(*NODE_KEYS).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(y) AS mean_y"),
        F.expr("min(y) = max(y) AS constant_y"),
    )


def compute_feature_stats(rows: DataFrame) -> DataFrame:
    """Compute statistics per node and feature in a single pass.

    ``surely_splits`` relies on the median being within one standard deviation of the mean: a maximum
    beyond that range must exceed the median.
    """
    feature_values = rows.selectExpr(
        *NODE_KEYS, "y", "posexplode(features) AS (feature, x)"
    ).withColumn("x", finite_or_null("x"))
    return feature_values.groupBy(*NODE_FEATURE_KEYS).agg(
        F.expr("count(*) AS n"),
        F.expr("count(x) = count(*) AS finite"),
        F.expr("min(x) < max(x) AS varies"),
        F.expr("max(x) AS top"),
        F.expr(
            "max(x) - avg(x) > 1.001 * stddev_pop(x) + 1e-9 * abs(max(x)) AS surely_splits"
        ),
        correlation("x", "y").alias("correlation"),
    )


def filter_candidate_features(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the features at least as strongly correlated as their node's best ``surely_splits`` feature.

    Medians are the expensive part of a split, and this usually leaves only one or two to compute per node.
    """
    min_strength = F.expr("max(IF(surely_splits, strength, 0D))").over(
        Window.partitionBy(*keys)
    )
    return (
        stats.withColumn("bar", min_strength)
        .where(f"bar - strength <= {TIE_TOLERANCE}")
        .drop("bar")
    )


def select_best_split(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``feature`` and ``threshold`` of the candidate with the highest ``strength`` in each node."""
    ranked = candidates.withColumn(
        "best", F.max("strength").over(Window.partitionBy(*keys))
    )
    tied = ranked.where(f"best - strength <= {TIE_TOLERANCE}")
    return tied.groupBy(*keys).agg(
        F.expr("min(feature) AS feature"),
        F.expr("min_by(threshold, feature) AS threshold"),
    )


class TreeLevel:
    """The training rows at one tree depth, with per-node statistics in ``nodes``."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._scratch = Scratch(rows.sparkSession)
        self.nodes = self._scratch.save(compute_node_stats(rows))
        sizes = self.nodes.agg(
            F.count("*"), F.min("n"), F.max("n"), F.sum("n"), narrow_rows(self.nodes)
        ).first()
        self.n_nodes, self.smallest, self.largest, self.n_rows, self._broadcast_size = (
            size or 0 for size in sizes
        )

    def release(self) -> None:
        """Delete the level's intermediate tables. Call only after everything derived from them is written."""
        self._scratch.release_all()

    def rows_in(self, nodes: DataFrame) -> DataFrame:
        return skew_aware_join(
            self.rows, nodes, NODE_KEYS, "left_semi", table_rows=self._broadcast_size
        )

    def medians(self, candidates: DataFrame) -> DataFrame:
        """Add the exact ``median``, and the count ``n_left`` at or below it, to rows from ``compute_feature_stats``.

        The features must be finite. For large nodes, a quantile sketch first bounds the median. Values
        outside the bounds are then aggregated into two counts before the shuffle, which leaves only
        about 1% of the values to sort.
        """
        keys = candidates.columns
        feature_values = self._readings(candidates)
        has_large_nodes = self.largest > ROWS_PER_TASK.get(self.rows.sparkSession)
        if has_large_nodes:
            bounds = (
                self._in_few_tasks(feature_values)
                .groupBy(*keys)
                .agg(F.expr(f"{_MEDIAN_BOUNDS_EXPR} AS bracket"))
            )
            feature_values = self._readings(bounds).withColumn(
                "x", F.expr(_MASK_OUT_OF_BOUNDS_EXPR)
            )
        counts = feature_values.groupBy(*keys, "x").agg(F.expr("count(*) AS weight"))
        return weighted_median(
            self._scratch.save(counts) if has_large_nodes else counts,
            keys,
            self.largest,
        )

    def decide(self, params: TreeParams, larger_than: int = 0) -> DataFrame:
        """Return the nodes with more than ``larger_than`` rows, with the ``feature`` and ``threshold`` of each split."""
        nodes = self.nodes.where(f"n > {larger_than}")
        splittable_nodes = nodes.where(f"n > {params.leaf_size} AND NOT constant_y")
        if params.max_depth is not None:
            splittable_nodes = splittable_nodes.where(
                f"length(path) < {params.max_depth}"
            )
        stats = compute_feature_stats(self.rows_in(splittable_nodes)).where(
            "finite AND varies"
        )
        candidates = filter_candidate_features(
            stats.selectExpr(
                "*", "nanvl(coalesce(abs(correlation), 0D), 0D) AS strength"
            ),
            NODE_KEYS,
        )
        valid_splits = (
            self._near_medians(candidates)
            if params.approximate
            else self._exact_medians(candidates)
        )
        return nodes.join(select_best_split(valid_splits, NODE_KEYS), NODE_KEYS, "left")

    def route(self, nodes: DataFrame) -> DataFrame:
        """Assign each row of a split node to a child: left if at or below the threshold, otherwise right."""
        splits = nodes.where("feature IS NOT NULL").select(
            *NODE_FEATURE_KEYS, "threshold"
        )
        joined = skew_aware_join(
            self.rows, splits, NODE_KEYS, table_rows=self._broadcast_size
        )
        child_path = F.expr(
            "concat(path, IF(features[feature] <= threshold, 'L', 'R'))"
        )
        return joined.withColumn("path", child_path).select(self.rows.columns)

    def _readings(self, node_features: DataFrame) -> DataFrame:
        """Join each (node, feature) row to the node's training rows, adding the feature value as ``x``."""
        lookup = self._scratch.save(node_features)
        joined = skew_aware_join(
            self.rows, lookup, NODE_KEYS, table_rows=estimate_broadcast_size(lookup)
        )
        return joined.selectExpr(*node_features.columns, "features[feature] AS x")

    def _in_few_tasks(self, feature_values: DataFrame) -> DataFrame:
        """Coalesce so that the task count scales with cores rather than data size.

        This limits the load on the single reducer that merges a node's sketches from every task.
        """
        return feature_values.coalesce(
            4 * feature_values.sparkSession.sparkContext.defaultParallelism
            + self.n_nodes
        )

    def _exact_medians(self, candidates: DataFrame) -> DataFrame:
        medians = self.medians(candidates.select(*NODE_FEATURE_KEYS, "n", "strength"))
        return medians.where("n_left < n").withColumnRenamed("median", "threshold")

    def _near_medians(self, candidates: DataFrame) -> DataFrame:
        feature_values = self._readings(
            candidates.select(*NODE_FEATURE_KEYS, "strength", "top")
        )
        medians = (
            self._in_few_tasks(feature_values)
            .groupBy(*NODE_FEATURE_KEYS, "strength")
            .agg(
                F.expr(f"{_MEDIAN_BOUNDS_EXPR}[0] AS threshold"),
                F.expr("2 * count_if(x = top) <= count(*) AS splits"),
            )
        )
        return medians.where("splits")
