"""Grow a subtree within a single task, once its root node is small enough.

Rows are kept sorted so that each node at the current depth is one contiguous segment. A whole
level can then be split with a few vectorized operations.
"""

import numpy as np
import pyarrow as pa

from eventlearn.operators.trees.growth import TIE_TOLERANCE, TreeParams


def _select_split_features(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the candidate feature most correlated with ``y`` in each segment, or -1 if there is none.

    ``x`` has one row per feature, with non-finite values replaced by NaN.
    """

    def sum_by_node(values):
        return np.add.reduceat(values, starts)

    def center_by_node(values):
        return values - np.repeat(sum_by_node(values) / sizes, sizes)

    strength = np.empty((len(x), len(sizes)))
    with np.errstate(all="ignore"):
        dy = center_by_node(y)
        dy_norm = np.sqrt(sum_by_node(dy * dy))
        for feature, feature_values in enumerate(x):
            node_max = np.maximum.reduceat(feature_values, starts)
            is_candidate = ~np.isnan(node_max) & (
                2 * sum_by_node(feature_values == np.repeat(node_max, sizes)) <= sizes
            )
            dx = center_by_node(feature_values)
            corr = sum_by_node(dx * dy) / (np.sqrt(sum_by_node(dx * dx)) * dy_norm)
            strength[feature] = np.where(
                is_candidate, np.where(np.isfinite(corr), np.abs(corr), 0.0), -1.0
            )
    max_strength = strength.max(axis=0)
    return np.where(
        max_strength >= 0, (max_strength - strength <= TIE_TOLERANCE).argmax(axis=0), -1
    )


def grow_subtree(rows: pa.Table, params: TreeParams) -> pa.Table:
    """Grow the subtree rooted at the single node containing ``rows`` and return its nodes, including the root."""
    tree, paths = rows["tree"][0].as_py(), [rows["path"][0].as_py()]
    y = rows["y"].to_numpy()
    x = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(y), -1)
    )
    x = np.where(np.isfinite(x), x, np.nan).T.copy()
    sizes = np.array([len(y)])
    levels = []
    while paths:
        starts = np.cumsum(sizes) - sizes
        feature = _select_split_features(x, y, starts, sizes)
        y_varies = np.minimum.reduceat(y, starts) < np.maximum.reduceat(y, starts)
        split_mask = (
            (feature >= 0)
            & y_varies
            & (sizes > params.leaf_size)
            & params.allows_split_at(len(paths[0]))
        )

        node_idx = np.repeat(np.arange(len(sizes)), sizes)
        feature_values = np.where(
            split_mask[node_idx], x[feature[node_idx], np.arange(len(y))], 0.0
        )
        order = np.lexsort((feature_values, node_idx))
        lower = feature_values[order[starts + (sizes - 1) // 2]]
        upper = feature_values[order[starts + sizes // 2]]
        midpoint = np.maximum(lower / 2 + upper / 2, lower)
        threshold = np.where(midpoint < upper, midpoint, lower)

        levels.append(
            pa.table(
                {
                    "tree": pa.repeat(tree, len(paths)),
                    "path": paths,
                    "n": sizes,
                    "mean_y": np.add.reduceat(y, starts) / sizes,
                    "feature": pa.array(feature, pa.int32(), mask=~split_mask),
                    "threshold": pa.array(threshold + 0.0, mask=~split_mask),
                }
            )
        )

        n_left = np.add.reduceat(feature_values <= threshold[node_idx], starts)
        sizes = np.column_stack([n_left, sizes - n_left])[split_mask].ravel()
        paths = [
            path + side
            for path, is_split in zip(paths, split_mask)
            if is_split
            for side in "LR"
        ]
        remaining = order[split_mask[node_idx]]
        x, y = x.take(remaining, axis=1), y[remaining]
    return pa.concat_tables(levels)
