"""Shared model-fitting utilities: size-bounded training inputs and probability calibration."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.sources.folders import Scratch


def select_most_frequent(
    counts: DataFrame, count_col: Column | str, budget: int, cost: str | None = None
) -> pa.Table:
    """Collect the approximate top rows by ``count_col`` whose total ``cost`` (default 1 per row) fits in ``budget``.

    To avoid a global sort, counts are grouped into log-scale buckets about 4% wide, each split 64 ways by row hash.
    The cutoff is read from the resulting histogram, which has fewer than 65,536 buckets.
    """
    bucket = 64 * F.floor(16 * F.log2(count_col)) + F.pmod(
        F.xxhash64(*counts.columns), 64
    )
    total_cost, min_bucket = 0, None
    for bucket_id, bucket_cost in sorted(
        counts.groupBy(bucket).agg(F.sum(cost or F.lit(1))).collect(), reverse=True
    ):
        total_cost += bucket_cost
        if total_cost > budget:
            break
        min_bucket = bucket_id
    return counts.where(bucket >= F.lit(min_bucket)).toArrow()


def sample_examples(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample untruncated ``label, text`` rows by ``id`` hash, up to ``max_rows`` or ``max_bytes``, dropping duplicates.

    The ``turn`` column is a pseudo-random sort key that does not depend on partitioning.
    """
    sample = examples.select(
        F.xxhash64("id").alias("draw"),
        "label",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Hashes are uniform, so prefilter to about twice the requested rows before sorting.
    (n_distinct,) = sample.agg(F.approx_count_distinct("draw")).first()
    sample = sample.where(
        F.col("draw") / 2.0**64 + 0.5 <= (2 * max_rows + 100) / (n_distinct or 1)
    )
    (max_hash,) = (
        sample.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()
    )
    sample = sample.where(F.col("draw") <= F.lit(max_hash)).distinct()
    sample = sample.selectExpr(
        "label",
        "text",
        "xxhash64(draw, label, text) AS turn",
        "octet_length(text) AS size",
    )
    sample = Scratch(examples.sparkSession).save(
        sample.where(F.col("size") <= max_bytes)
    )
    row_sizes = sample.select("turn", "size").orderBy("turn").limit(max_rows).toArrow()
    n_selected = np.count_nonzero(
        np.cumsum(row_sizes["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    max_sort_key = row_sizes["turn"][n_selected - 1].as_py() if n_selected else None
    return sample.where(F.col("turn") <= F.lit(max_sort_key)).drop("size")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_sigmoid(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map scores to positive-class probabilities.

    Targets are smoothed with one pseudo-count per class, so the slope stays finite for separable scores.
    """
    n_positive = weights[is_positive].sum()
    n_negative = weights[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(100):
        probs = sigmoid(features @ params)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
