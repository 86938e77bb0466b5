"""Sparse examples cached as array blocks, for iterative training that aggregates small statistics hundreds of times.

Like MLlib's solvers, training runs on an RDD: planning a query for each pass would take longer than the pass itself.
"""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_COLLECT_PARTITIONS = 16


class Block(NamedTuple):
    """Examples in COO format: a label per example, and a row index, feature position and value per stored entry."""

    labels: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    values: np.ndarray


def entries(vectors: pa.StructArray) -> list[np.ndarray]:
    """Return the row indices, feature positions and values stored in unwrapped sparse vectors."""
    positions = vectors.field("indices")
    values = vectors.field("values")
    return [
        array.to_numpy()
        for array in (
            positions.value_parent_indices(),
            positions.flatten(),
            values.flatten(),
        )
    ]


def to_blocks(examples: DataFrame) -> RDD:
    """Convert the ``label`` and sparse ``features`` columns to an RDD with one ``Block`` per Arrow batch."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"arrays": [pickle.dumps([batch[0].to_numpy(), *entries(batch[1])])]}
            )

    serialized_df = examples.select(
        "label", F.unwrap_udt("features").alias("vector")
    ).mapInArrow(serialize_batches, "arrays binary")
    return serialized_df.rdd.map(lambda row: Block(*pickle.loads(row.arrays)))


def sum_partitions(partial_sums: RDD) -> np.ndarray:
    """Sum the per-partition results. A two-level reduction is only worth its shuffle when there are many partitions."""
    return partial_sums.treeReduce(
        np.add,
        depth=1 if partial_sums.getNumPartitions() <= _MAX_COLLECT_PARTITIONS else 2,
    )


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist ``blocks`` within the context. Lineage is preserved, so blocks on a lost executor are recomputed."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()
