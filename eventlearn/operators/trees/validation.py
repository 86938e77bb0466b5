"""Evaluate a tree at several leaf sizes with a single fit and a single prediction pass.

The choice of split never depends on the leaf size. The tree for a larger leaf size is therefore the
unpruned tree restricted to the nodes whose parent has more rows than that size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators.ordered import with_running_aggregates, running_max
from eventlearn.operators.trees.growth import NODE_KEYS
from eventlearn.operators.trees.predict import Forest


def _map_to_pruned_leaves(nodes: DataFrame, leaf_sizes: Sequence[int]) -> DataFrame:
    """Map each unpruned leaf to the node (``owner``) that predicts for it after pruning to each ``leaf_size``.

    This is the last node in preorder, up to and including the leaf, that is retained after pruning.
    """
    parents = nodes.where("feature IS NOT NULL").selectExpr(
        "tree",
        "explode(array(concat(path, 'L'), concat(path, 'R'))) AS path",
        "n AS parent_n",
    )
    retained_exprs = {
        size: f"IF(parent_n <= {size}, NULL, struct(row_no, mean_y))"
        for size in leaf_sizes
    }
    last_retained = {
        f"before_{size}": running_max(F.expr(retained_exprs[size]))
        for size in retained_exprs
    }
    annotated_nodes = with_running_aggregates(
        nodes.join(parents, NODE_KEYS, "left"),
        ["tree"],
        ["row_no"],
        last_retained,
        sample_from=nodes,
    )
    owner_exprs = [
        f"struct({size} AS leaf_size, coalesce({retained_exprs[size]}, before_{size}) AS owner)"
        for size in retained_exprs
    ]
    return annotated_nodes.where("feature IS NULL").selectExpr(
        "tree", "row_no", f"array({', '.join(owner_exprs)}) AS owners"
    )


def compute_rmse_by_leaf_size(
    nodes: DataFrame, samples: DataFrame, leaf_sizes: Sequence[int]
) -> DataFrame:
    """Compute ``n_leaves``, ``train_rmse`` and ``test_rmse`` per ``tree`` and ``leaf_size``.

    ``nodes`` holds preorder-numbered trees grown with the smallest leaf size. ``samples`` must have a
    ``tree`` column and a ``held_out`` flag, and must include all of each tree's training samples.
    """
    by_leaf = (
        Forest(nodes)
        .predict(samples)
        .groupBy("tree", F.col("leaf_row_no").alias("row_no"), "held_out")
    )
    moments = by_leaf.agg(
        F.expr("count(*) AS n"),
        F.expr("avg(y) AS mean"),
        F.expr("var_pop(y) AS variance"),
    )
    moments_by_size = moments.join(
        _map_to_pruned_leaves(nodes, leaf_sizes), ["tree", "row_no"]
    ).selectExpr("*", "inline(owners)")

    def build_rmse_expr(condition: str) -> str:
        squared_error = "n * (variance + pow(mean - owner.mean_y, 2))"
        return f"sqrt(sum({squared_error}) FILTER (WHERE {condition}) / sum(n) FILTER (WHERE {condition}))"

    return moments_by_size.groupBy("tree", "leaf_size").agg(
        F.expr("count(DISTINCT owner.row_no) AS n_leaves"),
        F.expr(f"{build_rmse_expr('NOT held_out')} AS train_rmse"),
        F.expr(f"{build_rmse_expr('held_out')} AS test_rmse"),
    )
