"""Predict with any number of stored preorder trees, of any size and depth."""

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlearn.operators.ordered import with_global_row_number
from eventlearn.operators.sharing import share
from eventlearn.operators.skew import skew_aware_join
from eventlearn.operators.trees.walk import NODE_COLUMNS, NodeArrays
from eventlearn.settings import BROADCAST_ROWS, ROWS_PER_TASK
from eventlearn.sources.folders import Scratch

_MAX_TREE_NAME_LITERALS = 1_000


class Forest:
    """A table of preorder trees, prepared for prediction.

    A limited number of nodes is broadcast, prioritizing those above the largest subtrees. If all nodes
    fit, prediction needs no shuffle. Otherwise each sample traverses the broadcast nodes and is then
    shuffled to the block of consecutive rows containing its next node. Subtrees are contiguous in
    preorder, so a few such passes complete every traversal.
    """

    def __init__(self, nodes: DataFrame):
        self._nodes = nodes.select(NODE_COLUMNS)
        spark = nodes.sparkSession
        limit = BROADCAST_ROWS.get(spark)
        self._complete = self._nodes.count() <= limit
        broadcast_nodes = (
            self._nodes
            if self._complete
            else self._nodes.orderBy(F.desc("right_offset")).limit(limit)
        )
        node_arrays = NodeArrays(broadcast_nodes.toArrow())
        self._names = (
            node_arrays.trees.to_pylist()
            if self._complete and len(node_arrays.trees) <= _MAX_TREE_NAME_LITERALS
            else None
        )
        self._top = share(spark, node_arrays)

    def predict(self, samples: DataFrame) -> DataFrame:
        """Score each sample with its ``tree``, adding ``leaf_row_no`` and ``prediction`` and dropping ``features``.

        Feature values at or below the threshold go left. All others go right, including null, NaN and
        missing values. Both output columns are null if the traversal hits a missing offset, node or tree.
        """
        traversals = samples.selectExpr(
            "*",
            "0L AS next_row_no",
            "bigint(NULL) AS leaf_row_no",
            "double(NULL) AS prediction",
        )
        schema = traversals.schema.toNullable()
        broadcast_nodes = self._top

        def traverse_broadcast_nodes(batches):
            for batch in batches:
                yield from broadcast_nodes.value.advance(
                    pa.table(batch), holds_start=False
                ).to_batches()

        traversals = traversals.mapInArrow(traverse_broadcast_nodes, schema)
        if not self._complete:
            traversals = self._finish_by_block(traversals, schema)
        return traversals.drop("features", "next_row_no")

    def predict_with_each_tree(self, samples: DataFrame) -> DataFrame:
        """Run ``predict`` on every combination of sample and ``tree``."""
        if self._names is not None:
            tree_names = F.from_json(F.lit(json.dumps(self._names)), "array<string>")
            return self.predict(samples.withColumn("tree", F.explode(tree_names)))
        trees = with_global_row_number(
            self._nodes.select("tree").distinct(), ["tree"], "_tree_no"
        )
        n_trees = trees.count()
        exploded = samples.withColumn(
            "_tree_no", F.expr(f"explode(sequence(1L, {n_trees}L))")
        )
        return self.predict(
            skew_aware_join(exploded, trees, ["_tree_no"], table_rows=n_trees).drop(
                "_tree_no"
            )
        )

    def _finish_by_block(self, traversals: DataFrame, schema: StructType) -> DataFrame:
        scratch = Scratch(traversals.sparkSession)

        def save_pass(df: DataFrame) -> DataFrame:
            return scratch.save(
                df.withColumn(
                    "features", F.expr("IF(next_row_no IS NULL, NULL, features)")
                )
            )

        passes = [save_pass(traversals)]
        while not (pending := passes[-1].where("next_row_no IS NOT NULL")).isEmpty():
            passes.append(save_pass(self._through_blocks(pending, schema, scratch)))
        return reduce(DataFrame.unionByName, passes).where("next_row_no IS NULL")

    def _through_blocks(
        self, pending: DataFrame, schema: StructType, scratch: Scratch
    ) -> DataFrame:
        """Advance each traversal through its next block. Hot blocks are salted and replicated across tasks."""
        rows_per_task = ROWS_PER_TASK.get(pending.sparkSession)
        block_keys = ["tree", "_block"]
        traversals = pending.withColumn(
            "_block", F.expr(f"next_row_no DIV {rows_per_task}")
        )
        salt_counts = scratch.save(
            traversals.groupBy(*block_keys).agg(
                F.expr(f"ceil(count(*) / {rows_per_task}) AS _copies")
            )
        )
        traversals = skew_aware_join(traversals, salt_counts, block_keys).withColumn(
            "_copy", F.pmod(F.xxhash64(*schema.names), "_copies")
        )
        nodes = self._nodes.withColumn(
            "_block", F.expr(f"row_no DIV {rows_per_task}")
        ).join(salt_counts, block_keys)
        nodes = nodes.withColumn("_copy", F.expr("explode(sequence(0L, _copies - 1))"))

        def traverse_block(block_traversals, block_nodes):
            advanced = NodeArrays(block_nodes).advance(
                block_traversals.select(schema.names), holds_start=True
            )
            return advanced.cast(to_arrow_schema(schema))

        grouped = [
            df.drop("_copies").groupBy(*block_keys, "_copy")
            for df in (traversals, nodes)
        ]
        return grouped[0].cogroup(grouped[1]).applyInArrow(traverse_block, schema)
