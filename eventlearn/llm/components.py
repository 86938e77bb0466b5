"""Connected components by iterative graph contraction.

Each component is labelled with its smallest node. A labels table has a ``node, label`` row for all remaining nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.settings import ROWS_PER_TASK
from eventlearn.sources.folders import Scratch

EDGE_SCHEMA = "a long, b long"


def with_label(
    df: DataFrame, labels: DataFrame, node_col: str = "node", output_col: str = "label"
) -> DataFrame:
    """Look up the component label of ``node_col`` and store it in ``output_col``."""
    joined = df.join(labels.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("found", node_col)).drop("found")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component labels of the graph with edges ``a, b``.

    Each node is hooked to its smallest neighbour and the resulting trees are contracted to single nodes, which at least
    halves the graph every two iterations. Once the edges fit in one task, the rest is computed in memory.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.save(edges.where("a != b"))
    if edges.count() <= ROWS_PER_TASK.get(edges.sparkSession):
        labels = scratch.save(
            edges.coalesce(1).mapInArrow(_label_in_memory, "node long, label long")
        )
    else:
        parents = edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("label")
        )
        roots = _compress_paths(scratch, scratch.save(parents))
        contracted_edges = with_label(
            with_label(edges, roots, "a", "a"), roots, "b", "b"
        )
        labels = merge_components(roots, contracted_edges)
    scratch.release(edges)
    return labels


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updated labels after adding ``edges``, whose endpoints are component labels."""
    merged = connected_components(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    if merged.isEmpty():
        return labels
    return Scratch(labels.sparkSession).save(
        merged.unionByName(with_label(labels, merged, "label"))
    )


def _compress_paths(scratch: Scratch, parents: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, which halves the depth of the forest with each join."""
    while True:
        grandparents = parents.selectExpr("node AS label", "label AS above")
        updated = parents.select("node", "label").join(grandparents, "label", "left")
        updated = scratch.save(
            updated.selectExpr(
                "node", "coalesce(above, label) AS label", "isnotnull(above) AS moved"
            )
        )
        scratch.release(parents)
        if updated.where("moved").isEmpty():
            return updated.drop("moved")
        parents = updated


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(0), edges.min(0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[parents] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "label": nodes[parents[is_non_root]]}
    )
