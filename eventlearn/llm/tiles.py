"""Pairwise comparison of bucket members inside tasks, in bounded tiles and without materializing pairs as rows.

A bucket's **core** is a set of members that do not need to be compared with each other. Core and non-core members are
partitioned into blocks separately, and a tile pairs a non-core block with one other block. The cost is therefore linear
for a bucket that is almost entirely core, and no task holds more than two of its blocks at a time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.llm.tasks import block_bounds, value_sizes
from eventlearn.settings import get_shuffle_partitions

_TILE = ("bucket", "block", "other_block")


@dataclass(frozen=True)
class Tile:
    """Row ranges to compare: ``start:guests`` against ``guests:end``, and also against itself if ``diagonal``."""

    start: int
    guests: int
    end: int
    diagonal: bool


def replicate_to_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate each member to every tile it belongs to.

    ``members`` must have ``bucket, node, in_core`` and the bucket's ``core_weight`` and positive ``rest_weight``.
    ``capacity`` is the target average weight per block. The first core block is assigned to the diagonal tiles, so
    a small bucket needs only one tile.
    """
    n_noncore = F.ceil(F.col("rest_weight") / capacity)
    n_core = F.greatest(F.ceil(F.col("core_weight") / capacity), F.lit(1))
    in_core = F.col("in_core")
    own_block = F.col("own")
    partner_block = F.col("partner")
    replicated = members.select(
        "*",
        F.pmod(F.xxhash64("node"), F.when(in_core, n_core).otherwise(n_noncore)).alias(
            "own"
        ),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_core, n_noncore - 1).otherwise(n_noncore + n_core - 2),
            )
        ).alias("partner"),
    )
    core_block = F.when(own_block == 0, partner_block).otherwise(
        n_noncore + own_block - 1
    )
    tile_columns = {
        "block": F.when(in_core, partner_block).otherwise(
            F.least(own_block, partner_block)
        ),
        "other_block": F.when(in_core, core_block).otherwise(
            F.greatest(own_block, partner_block)
        ),
        "guest": in_core | (own_block > partner_block),
    }
    return replicated.withColumns(tile_columns).drop(
        "own", "partner", "in_core", "core_weight", "rest_weight"
    )


def map_tiles(
    replicated: DataFrame,
    compare: Callable[[pa.RecordBatch, list[Tile]], dict],
    schema: str,
) -> DataFrame:
    """Partition rows by tile and call ``compare`` on small batches of complete tiles. Requires a ``payload`` column."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            bounds = _tile_bounds(batch)
            for start, end in block_bounds(
                np.add.reduceat(value_sizes(batch["payload"]), bounds[:-1])
            ):
                chunk = batch[bounds[start] : bounds[end]]
                yield pa.record_batch(compare(chunk, _build_tiles(chunk)))

    # Tiles are small but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    partitioned = replicated.repartition(
        get_shuffle_partitions(replicated.sparkSession), *_TILE
    )
    return partitioned.sortWithinPartitions(*_TILE, "guest").mapInArrow(
        compare_partition, schema
    )


def _tile_bounds(batch: pa.RecordBatch) -> list[int]:
    keys = np.stack([batch[name].to_numpy() for name in _TILE])
    return [
        0,
        *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(),
        len(batch),
    ]


def _build_tiles(batch: pa.RecordBatch) -> list[Tile]:
    is_right = batch["guest"].to_numpy(zero_copy_only=False)
    is_diagonal = batch["block"].to_numpy() == batch["other_block"].to_numpy()
    return [
        Tile(a, b - np.count_nonzero(is_right[a:b]), b, is_diagonal[a])
        for a, b in pairwise(_tile_bounds(batch))
    ]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to tile boundaries so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = _tile_bounds(combined)[-2]
        if last_start:
            yield combined[:last_start]
        pending = [combined[last_start:]]
    yield from pending
