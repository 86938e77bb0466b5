"""Fit trees by splitting large nodes level by level across the cluster and growing each small subtree in one task."""

from functools import reduce

from pyspark.sql import DataFrame

from eventlearn.operators.trees.growth import NODE_KEYS, NODE_SCHEMA, TreeParams
from eventlearn.operators.trees.level import TreeLevel
from eventlearn.operators.trees.subtree import grow_subtree
from eventlearn.settings import ROWS_PER_TASK
from eventlearn.sources.folders import Scratch

# Each level doubles the number of nodes per file, which makes partial aggregation less effective. Rows are
# therefore rebalanced by node every few levels, with Spark splitting any partitions that are still large.
REGROUP_EVERY = 6

# Above this many features, the row limit per task is scaled down to keep the bytes per task constant.
_MAX_NARROW_FEATURES = 32


def _grow_small_subtrees(
    level: TreeLevel, params: TreeParams, subtree_rows: int
) -> DataFrame:
    rows = level.rows
    if level.largest > subtree_rows:
        rows = level.rows_in(level.nodes.where(f"n <= {subtree_rows}"))
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        level.n_rows // (4 * subtree_rows or 1),
    )
    # Range partitioning balances rows across tasks; hashing could put several large nodes in one partition.
    by_node = rows.repartitionByRange(n_partitions, *NODE_KEYS).groupBy(*NODE_KEYS)
    return by_node.applyInArrow(
        lambda node_rows: grow_subtree(node_rows, params), NODE_SCHEMA
    )


def _default_subtree_rows(root_level: TreeLevel) -> int:
    """Return a third of the row count, clamped to the minimum and maximum task size and kept below the total."""
    n_features = max(
        (row[0] for row in root_level.rows.selectExpr("size(features)").take(1)),
        default=0,
    )
    max_rows = (
        ROWS_PER_TASK.get(root_level.rows.sparkSession)
        * _MAX_NARROW_FEATURES
        // max(n_features, _MAX_NARROW_FEATURES)
    )
    return max(
        1,
        min(
            max(root_level.n_rows // 3, max_rows // 8), max_rows, root_level.n_rows - 1
        ),
    )


def grow_trees(
    rows: DataFrame, params: TreeParams = TreeParams(), subtree_rows: int | None = None
) -> DataFrame:
    """Grow a tree from each root node in ``rows`` and return all nodes.

    A node with at most ``subtree_rows`` rows is shuffled to one task, which grows the rest of its
    subtree. Balanced trees thus need about log2(rows / subtree_rows) distributed levels. Each level is
    written to shared scratch storage and deleted once the next is written. Only distributed levels
    compute approximate thresholds, so an approximate tree needs one for every depth.
    """
    scratch = Scratch(rows.sparkSession)
    level = TreeLevel(rows)
    subtree_rows = (
        0 if params.approximate else subtree_rows or _default_subtree_rows(level)
    )
    node_dfs, depth = [], 0
    while level is not None:
        depth += 1
        if level.smallest <= subtree_rows:
            node_dfs.append(
                scratch.save(_grow_small_subtrees(level, params, subtree_rows))
            )
        next_level = None
        if level.largest > subtree_rows:
            node_dfs.append(
                scratch.save(
                    level.decide(params, larger_than=subtree_rows).drop("constant_y")
                )
            )
            routed = level.route(node_dfs[-1])
            next_level = TreeLevel(
                scratch.save(
                    routed
                    if depth % REGROUP_EVERY
                    else routed.hint("rebalance", *NODE_KEYS)
                )
            )
        scratch.release(level.rows)
        level.release()
        level = next_level
    return reduce(DataFrame.unionByName, node_dfs)
