"""Grow a shallow tree on high-dimensional sparse samples with a 0/1 label, without densifying them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.statistics import sparse_correlation
from eventlearn.operators.ordered import weighted_median
from eventlearn.operators.skew import skew_aware_join
from eventlearn.operators.trees.level import (
    filter_candidate_features,
    select_best_split,
)
from eventlearn.sources.folders import Scratch

_NODE_KEYS = ["path"]

# A row's value for the node's feature. If it is not stored, array_position returns 0 and the value defaults to 0.
_FEATURE_VALUE_EXPR = (
    "coalesce(get(feature_values, int(array_position(positions, feature)) - 1), 0D)"
)


def _find_candidate_features(rows: DataFrame) -> DataFrame:
    """Find each node's candidate split features using only the nonzero values.

    If at least one and at most half of the values are positive, the median is below the maximum.
    """
    nonzeros = rows.selectExpr(
        "*", "inline(arrays_zip(positions, feature_values)) AS (feature, x)"
    ).where("x <> 0")
    stats = nonzeros.groupBy("path", "feature", "n", "risk").agg(
        F.abs(sparse_correlation("x", "label", "n", "risk")).alias("strength"),
        F.expr("2 * count_if(x > 0) BETWEEN 1 AND n AS surely_splits"),
    )
    return filter_candidate_features(
        stats.where("strength IS NOT NULL"), _NODE_KEYS
    ).select("path", "feature", "n", "strength")


def grow_sparse_tree(
    samples: DataFrame, n_features: int, leaf_size: int = 10, max_depth: int = 5
) -> DataFrame:
    """Grow a tree and return one row per node: ``path``, ``n``, ``risk`` (mean label), ``feature`` and ``threshold``.

    ``samples`` must have ``label``, ``positions`` and ``feature_values`` columns. The splitting rule matches
    the dense tree's, with missing values treated as zeros in both correlations and medians.
    """
    scratch = Scratch(samples.sparkSession)
    rows = scratch.save(
        samples.selectExpr("'' AS path", "label", "positions", "feature_values")
    )
    n_rows = rows.count()
    levels = []

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(_NODE_KEYS).agg(
            F.expr("count(*) AS n"), F.expr("avg(label) AS risk")
        )

    for depth in range(max_depth):
        nodes = aggregate_by_node(rows)
        max_nodes = 2**depth
        splittable_nodes = nodes.where(f"n > {leaf_size} AND risk > 0 AND risk < 1")
        candidates = scratch.save(
            _find_candidate_features(
                skew_aware_join(
                    rows, splittable_nodes, _NODE_KEYS, table_rows=max_nodes
                )
            )
        )

        feature_values = skew_aware_join(
            rows, candidates, _NODE_KEYS, table_rows=max_nodes * n_features
        ).withColumn("x", F.expr(_FEATURE_VALUE_EXPR))
        counts = feature_values.groupBy(*candidates.columns, "x").agg(
            F.expr("count(*) AS weight")
        )
        valid_splits = weighted_median(counts, candidates.columns, n_rows).where(
            "n_left < n"
        )
        best_splits = select_best_split(
            valid_splits.withColumnRenamed("median", "threshold"), _NODE_KEYS
        )
        levels.append(scratch.save(nodes.join(best_splits, _NODE_KEYS, "left")))

        joined = skew_aware_join(
            rows,
            levels[-1].where("feature IS NOT NULL"),
            _NODE_KEYS,
            table_rows=max_nodes,
        )
        child_path = F.expr(
            f"concat(path, IF({_FEATURE_VALUE_EXPR} <= threshold, 'L', 'R'))"
        )
        previous = rows
        rows = scratch.save(joined.withColumn("path", child_path).select(rows.columns))
        scratch.release(previous)
    leaves = aggregate_by_node(rows).selectExpr(
        "*", "int(NULL) AS feature", "double(NULL) AS threshold"
    )
    return reduce(DataFrame.unionByName, levels, leaves)
