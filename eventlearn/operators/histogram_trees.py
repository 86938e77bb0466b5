"""A classification tree and gradient-boosted trees whose cost scales with the stored entries of sparse vectors.

MLlib's trees scan every feature of every row at every level, about 100 times the entries that clinical examples store.
Here tasks build histograms from stored entries only, and derive a feature's zero statistics from the node total (Chen
and Guestrin, "XGBoost", 2016). Only the smaller child's histogram is built; its sibling's is obtained by subtraction.
Each level takes one pass, and tasks emit only histograms. These are shuffled by feature range and searched on the
executors, so the driver collects only each node's best splits.

Nodes use heap numbering: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators.sharing import share
from eventlearn.operators.sparse_blocks import Block, cached, entries, to_blocks

# Candidate thresholds for a feature: these quantiles of its non-zero values, plus both sides of zero.
_QUANTILES = [step / 8 for step in range(1, 8)]

_MIN_GAIN = 1e-9

# Cache the margins at this interval so that earlier trees are not evaluated again.
_TREES_PER_STAGE = 10

_SCORING_BATCH_SIZE = 1_000

# With at most this many tasks, search for splits on the driver to avoid a shuffle per level.
_DRIVER_SEARCH_LIMIT = 2

# Number of histogram tasks per additional feature range.
_TASKS_PER_RANGE = 8


class _Bins(NamedTuple):
    """One entry per bin, sorted by feature and then by ``top``, the bin's inclusive upper bound."""

    feature: np.ndarray
    top: np.ndarray


class _BinnedBlock(NamedTuple):
    """A ``Block`` with its entries sorted by ``bins``, plus each example's current margin."""

    labels: np.ndarray
    margins: np.ndarray
    rows: np.ndarray
    bins: np.ndarray


class _Split(NamedTuple):
    """A node split. Examples with an entry in bins ``first:end`` take the non-default branch, opposite to zeros."""

    node: int
    feature: int
    threshold: float
    first: int
    end: int


class _PartialHistogram(NamedTuple):
    """The non-empty histogram ``cells`` computed by one task for one level and bin range."""

    bin_range: tuple[int, int]
    level: int
    task: int
    cells: np.ndarray
    sums: np.ndarray


class _SplitCandidate(NamedTuple):
    """A split at a bin's upper bound, with sums for its node (``total``) and non-default branch (``unusual``)."""

    node: int
    bin: int
    gain: float
    total: list[float]
    unusual: list[float]


class _Tree(NamedTuple):
    """A fitted tree. ``splits`` lists parents before their children, and ``values`` has one entry per node."""

    splits: list[_Split]
    values: np.ndarray


class TreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` and ``prediction`` to rows with sparse ``features``."""

    trees = Param(
        Params._dummy(),
        "trees",
        "as JSON, each tree's node values and its splits' node, feature, threshold",
    )
    logistic = Param(
        Params._dummy(),
        "logistic",
        "whether the leaves add up to log-odds and not to a probability",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = json.loads(self.getOrDefault(self.trees))
        values = np.array([node_values for node_values, _ in trees])
        feature = np.full(values.shape, -1)
        threshold = np.zeros(values.shape)
        for tree_idx, (_, splits) in enumerate(trees):
            for node, *condition in splits:
                feature[tree_idx, node], threshold[tree_idx, node] = condition
        sum_leaves_udf = F.arrow_udf(
            lambda vectors: _sum_leaves(vectors, feature, threshold, values), "double"
        )
        score = sum_leaves_udf(F.unwrap_udt("features"))
        score = 1 / (1 + F.exp(-score)) if self.getOrDefault(self.logistic) else score
        probability = array_to_vector(F.array(1 - score, score))
        return dataset.withColumns(
            {"probability": probability, "prediction": (score > 0.5).cast("double")}
        )


class HistogramTrees(Estimator):
    """Fits one Gini tree to ``label`` and sparse ``features``, or boosted trees with logistic loss if ``rate`` is set.

    For two classes, Gini impurity is equivalent to the squared error of the labels, so both split on squared residuals.
    """

    def __init__(self, depth: int, n_trees: int = 1, rate: float | None = None):
        super().__init__()
        self.depth = depth
        self.n_trees = n_trees
        self.rate = rate

    def _fit(self, dataset: DataFrame) -> TreesModel:
        bins = _find_bins(dataset)
        broadcast_bins = share(dataset.sparkSession, bins)
        with cached(
            to_blocks(dataset).map(
                lambda block: _bin_block(block, broadcast_bins.value)
            )
        ) as blocks:
            if self.rate is None:
                splits, (n, residual, _) = _grow_tree(
                    blocks, bins, broadcast_bins, self.depth
                )
                trees = [_Tree(splits, 0.5 + residual / np.maximum(n, 1))]
            else:
                n, n_positive = dataset.agg(F.count("*"), F.sum("label")).first()
                trees = self._boost(
                    blocks,
                    bins,
                    broadcast_bins,
                    math.log((n_positive + 1) / (n - n_positive + 1)),
                )
        trees_json = json.dumps(
            [
                (tree.values.tolist(), [split[:3] for split in tree.splits])
                for tree in trees
            ]
        )
        return TreesModel()._set(trees=trees_json, logistic=self.rate is not None)

    def _boost(
        self,
        base_blocks: RDD,
        bins: _Bins,
        broadcast_bins: Broadcast,
        base_margin: float,
    ) -> list[_Tree]:
        trees = [_Tree([], np.full(2 << self.depth, base_margin))]
        n_applied = 0
        with ExitStack() as caches:
            for iteration in range(1, self.n_trees + 1):
                blocks = caches.enter_context(
                    cached(base_blocks.map(partial(_update_margins, trees[n_applied:])))
                )
                splits, (_, residual, hessian) = _grow_tree(
                    blocks, bins, broadcast_bins, self.depth
                )
                if iteration % _TREES_PER_STAGE == 0:
                    base_blocks, blocks, n_applied = blocks, base_blocks, len(trees)
                blocks.unpersist()
                # Newton step with L2 regularization, which shrinks the values of leaves with few examples.
                trees.append(_Tree(splits, self.rate * residual / (hessian + 1)))
        return trees


def _find_bins(examples: DataFrame) -> _Bins:
    vector = F.unwrap_udt("features")
    entries_df = examples.select(
        F.inline(F.arrays_zip(vector["indices"], vector["values"]))
    ).toDF("feature", "x")
    quantiles_expr = F.percentile_approx(F.nullifzero("x"), _QUANTILES, 1_000)
    stats = entries_df.groupBy("feature").agg(
        quantiles_expr, F.least(F.min("x"), F.lit(0)), F.greatest(F.max("x"), F.lit(0))
    )
    bins = {(0, math.inf)}
    for feature, quantiles, min_value, max_value in stats.collect():
        edges = [*(quantiles or []), -math.ulp(0.0), 0.0]
        bins |= {(feature, edge) for edge in edges if min_value <= edge < max_value} | {
            (feature, math.inf)
        }
    return _Bins(*map(np.array, zip(*sorted(bins))))


def _bin_block(block: Block, bins: _Bins) -> _BinnedBlock:
    bin_ids = np.searchsorted(bins.feature, block.positions)
    while (exceeds_bound := block.values > bins.top[bin_ids]).any():
        bin_ids += exceeds_bound
    order = np.argsort(bin_ids)
    rows = block.rows[order].astype(np.int32)
    bin_ids = bin_ids[order].astype(np.int32)
    return _BinnedBlock(block.labels, np.zeros(len(block.labels)), rows, bin_ids)


def _nodes(block: _BinnedBlock, splits: Sequence[_Split]) -> np.ndarray:
    """Return the leaf node of each example."""
    nodes = np.ones(len(block.labels), np.int32)
    entry_ranges = np.searchsorted(
        block.bins, np.array([(split.first, split.end) for split in splits], np.int32)
    )
    for split, (start, end) in zip(splits, entry_ranges):
        non_default_rows = block.rows[start:end]
        non_default_rows = non_default_rows[nodes[non_default_rows] == split.node]
        np.putmask(nodes, nodes == split.node, 2 * split.node + (split.threshold < 0))
        nodes[non_default_rows] ^= 1
    return nodes


def _update_margins(trees: Sequence[_Tree], block: _BinnedBlock) -> _BinnedBlock:
    return block._replace(
        margins=block.margins
        + sum(tree.values[_nodes(block, tree.splits)] for tree in trees)
    )


def _build_histograms(
    splits: Sequence[_Split],
    slot_of: np.ndarray,
    cuts: list[int],
    level: int,
    task: int,
    blocks: Iterator[_BinnedBlock],
) -> Iterator[tuple[int, _PartialHistogram]]:
    """Yield a task's count, residual and Hessian sums per cell, keyed by the bin range between consecutive ``cuts``.

    Each node's slot has one cell per bin, plus one for the node total, which is included in every range.
    """
    n_cells = cuts[-1] + 1
    sums = np.zeros((3, (slot_of.max() + 1) * n_cells))
    for block in blocks:
        probs = 0.5 + np.tanh(block.margins / 2) / 2
        slots = slot_of[_nodes(block, splits)]
        active_rows = np.flatnonzero(slots >= 0)
        active_entries = np.flatnonzero((slots >= 0).take(block.rows))
        rows = np.append(block.rows[active_entries], active_rows)
        cells = slots[rows] * n_cells + np.append(
            block.bins[active_entries], np.full(len(active_rows), n_cells - 1)
        )
        for total, terms in zip(
            sums, (np.ones(len(slots)), block.labels - probs, probs * (1 - probs))
        ):
            np.add.at(total, cells, terms[rows])
    non_empty = np.flatnonzero(sums[0] > 0)
    slot, cell = np.divmod(non_empty, n_cells)
    for range_idx, (start, end) in enumerate(pairwise(cuts)):
        in_range = (cell >= start) & (cell < end) | (cell == n_cells - 1)
        cells = (
            slot[in_range] * (end - start + 1) + np.minimum(cell[in_range], end) - start
        )
        yield range_idx, _PartialHistogram(
            (start, end), level, task, cells, sums[:, non_empty[in_range]]
        )


def _non_default_bin_ranges(bins: _Bins) -> tuple[np.ndarray, np.ndarray]:
    """For a split at each bin's upper bound, return the start and end of the bins on the opposite side from zero."""
    starts, ends = (
        np.searchsorted(bins.feature, bins.feature, side) for side in ("left", "right")
    )
    next_bins = np.arange(len(bins.top)) + 1
    return np.where(bins.top < 0, starts, next_bins), np.where(
        bins.top < 0, next_bins, ends
    )


def _last_level_histograms(
    levels: Sequence[list[int]], n_cells: int, parts: Iterable[_PartialHistogram]
) -> dict[int, np.ndarray]:
    """Return the histogram of every node in the last level, deriving siblings of ``levels`` nodes by subtraction."""
    level_sums, histograms = [
        np.zeros((3, len(nodes), n_cells)) for nodes in levels
    ], {}
    for part in parts:
        for total, terms in zip(level_sums[part.level].reshape(3, -1), part.sums):
            total[part.cells] += terms
    for nodes, sums in zip(levels, level_sums):
        parents, histograms = histograms, dict(zip(nodes, sums.swapaxes(0, 1)))
        histograms |= {
            node ^ 1: parents[node // 2] - histograms[node]
            for node in nodes
            if node > 1
        }
    return histograms


def _find_split_candidates(
    bins: _Bins,
    levels: Sequence[list[int]],
    histograms: Iterable[tuple[int, _PartialHistogram]],
) -> Iterator[_SplitCandidate]:
    """Yield the splits per bin range and node that could be the global best, where ties go to the lowest bin."""
    # Sort so that floating-point sums do not depend on shuffle order.
    sorted_parts = sorted((part for _, part in histograms), key=lambda part: part[:3])
    for (start, end), parts in groupby(sorted_parts, lambda part: part.bin_range):
        starts, ends = _non_default_bin_ranges(
            _Bins(bins.feature[start:end], bins.top[start:end])
        )
        for node, histogram in _last_level_histograms(
            levels, end - start + 1, parts
        ).items():
            total = histogram[:, -1]
            prefix_sums = np.cumsum(histogram, axis=1) - histogram
            non_default = prefix_sums.take(ends, 1) - prefix_sums.take(starts, 1)
            balance = non_default[0] * (total[0] - non_default[0]) / total[0]
            gains = (
                non_default[1] - non_default[0] * total[1] / total[0]
            ) ** 2 / np.where(balance > 0, balance, np.inf)
            tied_bins = np.flatnonzero(gains >= gains.max() - _MIN_GAIN)
            is_new_max = (
                np.diff(np.maximum.accumulate(gains[tied_bins]), prepend=-1) > 0
            )
            for idx in tied_bins[is_new_max].tolist():
                yield _SplitCandidate(
                    node,
                    start + idx,
                    gains[idx].item(),
                    total.tolist(),
                    non_default[:, idx].tolist(),
                )


def _grow_tree(
    blocks: RDD, bins: _Bins, broadcast_bins: Broadcast, depth: int
) -> tuple[list[_Split], np.ndarray]:
    """Grow one tree and return its splits and each node's count, residual and Hessian sums."""
    splits, totals, (starts, ends) = (
        [],
        np.zeros((3, 2 << depth)),
        _non_default_bin_ranges(bins),
    )
    n_tasks = blocks.getNumPartitions()
    n_bins = len(bins.top)
    n_ranges = 1 + n_tasks // _TASKS_PER_RANGE
    start_features = np.unique(bins.feature[np.arange(n_ranges) * n_bins // n_ranges])
    cuts = [*np.searchsorted(bins.feature, start_features).tolist(), n_bins]
    levels, active_nodes, collected, shuffled = [], [1], [], None
    while active_nodes and active_nodes[0] < 1 << depth:
        slot_of = np.full(1 << depth, -1)
        slot_of[active_nodes] = range(len(active_nodes))
        histograms = blocks.mapPartitionsWithIndex(
            partial(_build_histograms, tuple(splits), slot_of, cuts, len(levels))
        )
        levels, active_nodes = [*levels, active_nodes], []
        if n_tasks <= _DRIVER_SEARCH_LIMIT:
            collected += histograms.collect()
            candidates = _find_split_candidates(bins, levels, collected)
        else:
            # Earlier levels are reread from their shuffle output, which is co-partitioned with this level's.
            histograms = histograms.partitionBy(n_ranges)
            shuffled = (
                histograms
                if shuffled is None
                else shuffled.union(histograms).partitionBy(n_ranges)
            )
            candidates = shuffled.mapPartitions(
                lambda parts, levels=levels: _find_split_candidates(
                    broadcast_bins.value, levels, parts
                )
            ).collect()
        for node, (*node_candidates,) in groupby(
            sorted(candidates), lambda candidate: candidate.node
        ):
            max_gain = max(candidate.gain for candidate in node_candidates)
            best = next(
                candidate
                for candidate in node_candidates
                if candidate.gain >= max_gain - _MIN_GAIN
            )
            totals[:, node] = best.total
            if best.gain > 2 * _MIN_GAIN:
                splits.append(
                    _Split(
                        node,
                        *(column[best.bin].item() for column in (*bins, starts, ends)),
                    )
                )
                child = 2 * node + (splits[-1].threshold >= 0)
                totals[:, child], totals[:, child ^ 1] = (
                    best.unusual,
                    totals[:, node] - best.unusual,
                )
                active_nodes.append(
                    child if totals[0, child] <= totals[0, child ^ 1] else child ^ 1
                )
    if shuffled is not None:
        shuffled.cleanShuffleDependencies()
    return splits, totals


def _sum_leaves(
    vectors: pa.StructArray,
    feature: np.ndarray,
    threshold: np.ndarray,
    values: np.ndarray,
) -> pa.Array:
    """Sum each vector's leaf values, traversing all trees at once over a dense copy of only the split features."""
    split_features, column = np.unique(feature, return_inverse=True)
    trees, sums = np.arange(len(values)), []
    for start in range(0, len(vectors), _SCORING_BATCH_SIZE):
        batch = vectors[start : start + _SCORING_BATCH_SIZE]
        (rows, positions, entry_values), x = entries(batch), np.zeros(
            (len(batch), len(split_features))
        )
        is_used = np.isin(positions, split_features)
        x[rows[is_used], np.searchsorted(split_features, positions[is_used])] = (
            entry_values[is_used]
        )
        nodes = np.ones((len(batch), len(trees)), np.int64)
        while (is_internal := feature[trees, nodes] >= 0).any():
            go_right = (
                np.take_along_axis(x, column[trees, nodes], 1) > threshold[trees, nodes]
            )
            nodes = np.where(is_internal, 2 * nodes + go_right, nodes)
        sums.append(values[trees, nodes].sum(1))
    return pa.array(np.concatenate(sums))
