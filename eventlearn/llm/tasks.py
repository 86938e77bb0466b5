"""Helpers for applying NumPy kernels to a column in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlearn.llm.ragged import Ragged, sizes_to_offsets

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_SIZE = 1 << 18


def block_bounds(
    sizes: np.ndarray, block_size: int = BLOCK_SIZE
) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, end)`` ranges. A range may exceed ``block_size`` by less than its last item's size."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // block_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each text (in bytes) or list, plus one so that empty values count toward the block size."""
    sizes = (
        values.value_lengths()
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return sizes.fill_null(0).to_numpy().astype(np.int64) + 1


def blocks(values: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[pa.Array]:
    return (
        values[start:end]
        for start, end in block_bounds(value_sizes(values), block_size)
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int = BLOCK_SIZE
) -> Iterator[Ragged]:
    """Split the first column of each batch into blocks, yielding each as a ragged byte array."""
    return (
        Ragged.of_texts(block)
        for batch in batches
        for block in blocks(batch.column(0), block_size)
    )


def map_blocks(
    column: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply ``kernel`` to a text or list column. Memory use scales with the block size or the longest value."""

    def apply_kernel(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(block) for block in blocks(values, block_size)])

    # Mark the UDF nondeterministic, or the optimizer duplicates it in every filter and projection that uses its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(column)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
