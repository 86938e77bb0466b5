"""Vectorized traversal of the nodes loaded in one task, advancing a batch of samples one level at a time."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

NODE_COLUMNS = [
    "tree",
    "row_no",
    "feature",
    "node_value",
    "left_offset",
    "right_offset",
]

# Sentinel for a finished traversal or a node that is not loaded in this task.
_NULL_INDEX = -1


def _to_numpy(column: pa.ChunkedArray, null=None) -> np.ndarray:
    return (column if null is None else column.fill_null(null)).to_numpy()


class NodeArrays:
    """A subset of the nodes of one or more preorder trees, stored as arrays."""

    def __init__(self, nodes: pa.Table):
        self.trees = nodes["tree"].unique()
        self.row_no = _to_numpy(nodes["row_no"])
        tree_idx = self._tree_numbers(nodes)
        self.index = pd.Index(self.row_no * len(self.trees) + tree_idx)
        self.is_leaf = _to_numpy(nodes["feature"].is_null())
        self.feature = _to_numpy(nodes["feature"], null=0)
        self.value = _to_numpy(nodes["node_value"])
        offsets = np.stack(
            [
                _to_numpy(nodes[offset_col], null=0)
                for offset_col in ("left_offset", "right_offset")
            ]
        )
        self.child_row_no = np.where(offsets > 0, self.row_no + offsets, _NULL_INDEX)
        self.child = np.stack(
            [self._find(tree_idx, row_no) for row_no in self.child_row_no]
        )

    def _tree_numbers(self, rows: pa.Table) -> np.ndarray:
        return _to_numpy(
            pc.index_in(rows["tree"].cast(self.trees.type), self.trees),
            null=_NULL_INDEX,
        )

    def _find(self, tree_idx: np.ndarray, row_no: np.ndarray) -> np.ndarray:
        return np.where(
            tree_idx == _NULL_INDEX,
            _NULL_INDEX,
            self.index.get_indexer(row_no * len(self.trees) + tree_idx),
        )

    def advance(self, traversals: pa.Table, holds_start: bool) -> pa.Table:
        """Advance each traversal from ``next_row_no`` until it finishes or needs a node that is not loaded.

        A finished traversal has a null ``next_row_no``, with ``leaf_row_no`` and ``prediction`` set if it
        reached a leaf. With ``holds_start``, a start node that is not loaded is treated as nonexistent.
        """
        feature_arrays = traversals["features"].combine_chunks()
        feature_values = np.append(
            feature_arrays.flatten().to_numpy(zero_copy_only=False), np.nan
        )
        lengths = feature_arrays.value_lengths().fill_null(0).to_numpy()
        starts = np.cumsum(lengths) - lengths

        next_row_no = _to_numpy(traversals["next_row_no"]).copy()
        leaf_row_no = np.full(len(traversals), _NULL_INDEX)
        prediction = np.zeros(len(traversals))
        node_idx = self._find(self._tree_numbers(traversals), next_row_no)
        if holds_start:
            next_row_no[node_idx == _NULL_INDEX] = _NULL_INDEX
        sample_idx = np.arange(len(traversals))
        while (is_loaded := node_idx != _NULL_INDEX).any():
            sample_idx = sample_idx[is_loaded]
            node_idx = node_idx[is_loaded]
            at_leaf = self.is_leaf[node_idx]
            done_idx = sample_idx[at_leaf]
            leaf_idx = node_idx[at_leaf]
            next_row_no[done_idx], leaf_row_no[done_idx], prediction[done_idx] = (
                _NULL_INDEX,
                self.row_no[leaf_idx],
                self.value[leaf_idx],
            )

            sample_idx = sample_idx[~at_leaf]
            node_idx = node_idx[~at_leaf]
            feature = self.feature[node_idx]
            # A missing feature indexes the NaN appended above, so it goes right like any other NaN.
            value_idx = np.where(
                (feature >= 0) & (feature < lengths[sample_idx]),
                starts[sample_idx] + feature,
                -1,
            )
            side = np.where(feature_values[value_idx] <= self.value[node_idx], 0, 1)
            next_row_no[sample_idx], node_idx = (
                self.child_row_no[side, node_idx],
                self.child[side, node_idx],
            )

        updated_cols = {
            "next_row_no": pa.array(next_row_no, mask=next_row_no == _NULL_INDEX),
            "leaf_row_no": pa.array(leaf_row_no, mask=leaf_row_no == _NULL_INDEX),
            "prediction": pa.array(prediction, mask=leaf_row_no == _NULL_INDEX),
        }
        return pa.table(
            {
                name: updated_cols.get(name, traversals[name])
                for name in traversals.column_names
            }
        )
