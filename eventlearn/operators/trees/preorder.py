"""Convert between nodes keyed by path and the preorder table used to store trees.

In that table the root has ``row_no`` 0, and a split node's children are ``left_offset`` and
``right_offset`` rows after it. ``node_value`` is a split node's threshold or a leaf's prediction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators.ordered import (
    with_running_aggregates,
    running_count,
    running_sum,
)
from eventlearn.operators.skew import skew_aware_join
from eventlearn.operators.trees.growth import NODE_KEYS
from eventlearn.sources.folders import Scratch


def number_nodes_preorder(nodes: DataFrame) -> DataFrame:
    """Assign row numbers and child offsets within each tree. Sorting by path yields preorder."""
    numbered = with_running_aggregates(
        nodes, ["tree"], ["path"], {"row_no": running_count()}
    )
    right_children = numbered.where("endswith(path, 'R')").selectExpr(
        "tree", "left(path, length(path) - 1) AS path", "row_no AS right_row_no"
    )
    return numbered.join(right_children, NODE_KEYS, "left").selectExpr(
        *NODE_KEYS,
        "row_no",
        "n",
        "mean_y",
        "feature",
        "coalesce(threshold, mean_y) AS node_value",
        "IF(feature IS NULL, NULL, 1L) AS left_offset",
        "right_row_no - row_no AS right_offset",
    )


def with_paths(nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from their root, with ``path``, ``parent_row_no`` and ``is_leaf``.

    Uses pointer jumping: each node starts with the edge from its parent, then repeatedly prepends the
    partial path of its furthest known ancestor. This doubles the path length, so depth d takes log2(d) joins.
    """
    children_expr = "inline(array(struct('L' AS path, left_offset AS jump), struct('R' AS path, right_offset AS jump)))"
    edges = nodes.where("feature IS NOT NULL").selectExpr(
        "tree", "row_no AS parent_row_no", children_expr
    )
    edges = edges.where("jump > 0").selectExpr(
        "tree", "parent_row_no + jump AS row_no", "parent_row_no", "path"
    )
    linked_nodes = nodes.join(edges, ["tree", "row_no"], "left").where(
        "row_no = 0 OR parent_row_no IS NOT NULL"
    )

    scratch = Scratch(nodes.sparkSession)
    passthrough_cols = ["tree", "row_no", "parent_row_no", "is_leaf"]
    paths = scratch.save(
        linked_nodes.withColumn("is_leaf", F.isnull("feature")).selectExpr(
            *passthrough_cols,
            "coalesce(parent_row_no, 0) AS ancestor",
            "coalesce(path, '') AS path",
        )
    )
    while not (pending := paths.where("ancestor <> 0")).isEmpty():
        ancestors = paths.selectExpr(
            "tree", "row_no AS ancestor", "ancestor AS further", "path AS stretch"
        )
        extended = skew_aware_join(pending, ancestors, ["tree", "ancestor"]).selectExpr(
            *passthrough_cols, "further AS ancestor", "concat(stretch, path) AS path"
        )
        previous = paths
        paths = scratch.save(paths.where("ancestor = 0").unionByName(extended))
        scratch.release(previous)
    return paths.drop("ancestor")


def with_leaf_counts(nodes: DataFrame) -> DataFrame:
    """Add ``n_leaves``, the number of leaves in each node's subtree.

    A subtree contains exactly the paths that sort between its root's path and that path suffixed with Z,
    so the result is the difference between the running leaf counts at those two boundaries.
    """
    boundaries = nodes.selectExpr(
        *NODE_KEYS,
        """inline(array(struct(path AS mark, -1 AS sign, int(is_leaf) AS leaf),
                        struct(concat(path, 'Z') AS mark, 1 AS sign, 0 AS leaf)))""",
    )
    running_counts = with_running_aggregates(
        boundaries, ["tree"], ["mark"], {"leaves_before": running_sum("leaf")}
    )
    return nodes.join(
        running_counts.groupBy(*NODE_KEYS).agg(
            F.expr("sum(sign * leaves_before) AS n_leaves")
        ),
        NODE_KEYS,
    )
