"""Connected components of the graph whose edges join nodes that share a bucket and satisfy a match predicate.

A first pass connects most matching nodes with a linear number of comparisons. Only buckets that still span multiple
components are then searched exhaustively, and only for cross-component pairs. The result is equivalent to comparing all
pairs in every bucket, but a million near-duplicates need only about a million comparisons.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_components,
    with_label,
)
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tiles import Tile, replicate_to_tiles, map_tiles
from eventlearn.operators.skew import find_hot_keys
from eventlearn.settings import get_shuffle_partitions
from eventlearn.sources.folders import Scratch

# Takes an array of payloads and returns a predicate that maps left and right row indices to a mask of matching pairs.
Relation = Callable[[pa.Array], Callable[[int | np.ndarray, np.ndarray], np.ndarray]]


def link_postings(
    postings: DataFrame, nodes: DataFrame, relation: Relation, nodes_per_block: int
) -> DataFrame:
    """Return component labels for an index where each node has many ``postings`` (bucket, node) and a small payload.

    ``nodes`` has columns ``node, payload``. The index is shuffled without payloads. Each bucket member is first
    compared with the bucket's minimum node, once per pair regardless of how many buckets they share.

    A cluster of near-duplicates appears in almost all of its members' buckets. To avoid shuffling it once per bucket,
    buckets with the same minimum node are pooled before any join. That node's bucket count bounds the buckets per pool.
    """

    def filter_matching_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = relation(pa.concat_arrays([batch["of_a"], batch["of_b"]]))
            yield batch.select(["a", "b"]).filter(
                is_match(*np.arange(2 * len(batch)).reshape(2, -1))
            )

    scratch = Scratch(postings.sparkSession)
    shared_postings = scratch.save(_assign_bucket_leaders(postings))
    leader_pairs = (
        shared_postings.where("node != leader")
        .select("node", "leader")
        .distinct()
        .toDF("a", "b")
    )
    leader_pairs = leader_pairs.join(nodes.toDF("a", "of_a"), "a").join(
        nodes.toDF("b", "of_b"), "b"
    )
    labels = connected_components(
        leader_pairs.mapInArrow(filter_matching_pairs, EDGE_SCHEMA)
    )
    pooled = (
        shared_postings.groupBy("pool", "node")
        .agg(F.collect_list("bucket"))
        .toDF("bucket", "node", "own_buckets")
    )
    labels = _link_remaining_pairs(
        pooled.withColumn("weight", F.lit(1)), labels, nodes, relation, nodes_per_block
    )
    scratch.release(shared_postings)
    return labels


def link_groups(members: DataFrame, relation: Relation, capacity: int) -> DataFrame:
    """Return component labels for nodes that each belong to one bucket and have a large payload.

    ``members`` is a materialized table of ``bucket, node, payload, weight, bucket_weight``. A bucket within
    ``capacity`` is processed as one tile. In larger buckets, each member is first assigned to two random blocks so
    that components connect across blocks.
    """
    is_oversized = F.col("bucket_weight") > capacity
    n_blocks = F.when(
        is_oversized, F.ceil(2 * F.col("bucket_weight") / capacity)
    ).otherwise(1)
    block_ids = F.array_distinct(
        F.array(
            *[F.pmod(F.xxhash64("node", F.lit(salt)), n_blocks) for salt in range(2)]
        )
    )
    tiled = members.select(
        "bucket",
        F.col("node").alias("label"),
        "payload",
        F.explode(block_ids).alias("block"),
    )
    tiled = tiled.withColumns(
        {
            "other_block": F.col("block"),
            "guest": F.lit(False),
            "own_buckets": F.array("bucket"),
        }
    )
    labels = connected_components(_find_spanning_edges(tiled, relation))
    oversized = members.where(is_oversized)
    if oversized.isEmpty():
        return labels
    payloads = oversized.select("node", "payload")
    unpooled = oversized.selectExpr(
        "bucket", "node", "weight", "array(bucket) AS own_buckets"
    )
    return _link_remaining_pairs(unpooled, labels, payloads, relation, capacity)


def _assign_bucket_leaders(postings: DataFrame) -> DataFrame:
    """Return the postings of multi-member buckets with a ``leader``. Hot buckets are salted, with one leader per salt.

    ``pool`` is the bucket's minimum node across all salts.
    """

    def with_leader(df: DataFrame, *salt) -> DataFrame:
        window = Window.partitionBy("bucket", *salt)
        return df.withColumns(
            {"leader": F.min("node").over(window), "n": F.count("*").over(window)}
        )

    hot_keys = find_hot_keys(postings, ["bucket"])
    shared_postings = with_leader(
        postings if hot_keys is None else hot_keys.outside(postings)
    ).where("n > 1")
    shared_postings = shared_postings.withColumn("pool", F.col("leader"))
    if hot_keys is not None:
        salt = F.pmod(
            F.xxhash64("bucket", "node"), get_shuffle_partitions(postings.sparkSession)
        )
        salted = Scratch(postings.sparkSession).save(
            with_leader(hot_keys.within(postings), salt)
        )
        pools = salted.groupBy("bucket").agg(F.min("leader").alias("pool"))
        shared_postings = shared_postings.unionByName(
            salted.join(F.broadcast(pools), "bucket")
        )
    return shared_postings.drop("n")


def _link_remaining_pairs(
    members: DataFrame,
    labels: DataFrame,
    nodes: DataFrame,
    relation: Relation,
    capacity: int,
) -> DataFrame:
    """Compare all cross-component pairs with overlapping ``own_buckets`` and return the updated labels.

    ``members`` has one row per node and bucket pool, with the pool id in ``bucket``. A pool's core is its component
    with the largest total weight.
    """
    scratch = Scratch(members.sparkSession)
    members = scratch.save(with_label(members, labels))
    component_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    cores = component_weights.groupBy("bucket").agg(
        F.expr("max_by(label, struct(weight, label)) AS core_label"),
        F.expr("max(weight) AS core_weight"),
        F.expr("sum(weight) - max(weight) AS rest_weight"),
    )
    unresolved = scratch.save(cores.where("rest_weight > 0"))
    if not unresolved.isEmpty():
        pools = (
            members.join(unresolved, "bucket")
            .withColumn("in_core", F.expr("label = core_label"))
            .drop("core_label")
        )
        tiled = replicate_to_tiles(pools.join(nodes, "node"), capacity).drop(
            "node", "weight"
        )
        labels = merge_components(labels, _find_spanning_edges(tiled, relation))
    scratch.release_all()
    return labels


def _find_spanning_edges(tiled: DataFrame, relation: Relation) -> DataFrame:
    """Return each tile's spanning forest over labels, built from matching rows with overlapping ``own_buckets``."""

    def find_edges(batch: pa.RecordBatch, tiles: list[Tile]) -> dict:
        is_match = relation(batch["payload"])
        labels = batch["label"].to_numpy().copy()
        edges = []
        buckets = Ragged.of_lists(batch["own_buckets"])

        def filter_by_shared_bucket(row: int, candidates: np.ndarray) -> list[int]:
            row_buckets = set(buckets[row].tolist())
            return [
                other
                for other in candidates.tolist()
                if not row_buckets.isdisjoint(buckets[other].tolist())
            ]

        for tile in tiles:
            tile_labels = labels[tile.start : tile.end]
            for row in range(tile.start, tile.guests):
                start = row + 1 if tile.diagonal else tile.guests
                candidates = start + np.flatnonzero(
                    labels[start : tile.end] != labels[row]
                )
                if len(candidates) and (
                    matches := filter_by_shared_bucket(
                        row, candidates[is_match(row, candidates)]
                    )
                ):
                    matched_labels = np.unique(labels[matches])
                    edges.extend((labels[row], other) for other in matched_labels)
                    tile_labels[np.isin(tile_labels, matched_labels)] = labels[row]
        return dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T))

    return map_tiles(tiled, find_edges, EDGE_SCHEMA)
