"""Near-duplicate detection for embeddings using spherical-cap locality-sensitive filters.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice
Sieving" (2016). A filter is a direction, and a vector passes it if their inner product exceeds the cap height. The
filters of a product code are all sums of one codeword per block, so matches are found without an exhaustive search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.llm.components import with_label
from eventlearn.llm.linking import link_postings
from eventlearn.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from eventlearn.llm.tiles import Tile, replicate_to_tiles, map_tiles
from eventlearn.sources.folders import Scratch

# Lower-dimensional vectors are rotated into this many dimensions; otherwise a large code's caps would be too narrow.
_MIN_DIMENSIONS = 64

_DECODE_BATCH_SIZE = 512
_TRIAL_PAIRS = 2048


@dataclass(frozen=True)
class ProductCode:
    """A product code. ``words[block]`` holds the block's codewords as columns, already rotated into the input space."""

    words: np.ndarray
    height: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry per filter that a row passes.

        Filter ids are built block by block. A prefix is pruned once even its best completion cannot reach ``height``.
        """
        scores = unit_vectors.astype(np.float32) @ self.words
        max_scores = scores.max(2)
        slack = max_scores.sum(0) - np.float32(self.height)
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        margin = slack
        for block_scores, block_max in zip(scores, max_scores):
            row_idx, codeword = np.divmod(
                np.flatnonzero(block_scores >= (block_max - slack)[:, None]),
                block_scores.shape[1],
            )
            n_candidates = np.bincount(row_idx, minlength=len(unit_vectors))
            prefix = np.repeat(np.arange(len(rows)), n_candidates[rows])
            codeword = codeword[
                concat_ranges(sizes_to_offsets(n_candidates)[rows], n_candidates[rows])
            ]
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * block_scores.shape[1] + codeword
            margin = margin[prefix] - (block_max[rows] - block_scores[rows, codeword])
            rows = rows[margin >= 0]
            filter_ids = filter_ids[margin >= 0]
            margin = margin[margin >= 0]
        return rows, filter_ids


@dataclass(frozen=True)
class CapFilters:
    """Settings for independent codes of ``words ** blocks`` filters, of which a vector passes ``passes`` on average.

    The number of codes is chosen so that a pair exactly at the threshold shares a filter with probability ``recall``.
    Unrelated vectors rarely collide as long as there are more filters per code than vectors per label.
    """

    blocks: int = 3
    words: int = 256
    passes: float = 3.0
    recall: float = 0.999
    seed: int = 1

    def codes(self, dimensions: int, min_cosine: float) -> list[ProductCode]:
        rng = np.random.default_rng([self.seed, dimensions])
        block_dim = math.ceil(max(dimensions, _MIN_DIMENSIONS) / self.blocks)
        padded_dim = block_dim * self.blocks
        height = _cap_height(padded_dim, self.passes / self.words**self.blocks)

        def sample_code(input_dim: int) -> ProductCode:
            rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))[0][
                :input_dim
            ]
            codewords = _normalize(
                rng.normal(size=(self.blocks, self.words, block_dim))
            ) / math.sqrt(self.blocks)
            rotated = rotation.reshape(input_dim, self.blocks, block_dim).swapaxes(
                0, 1
            ) @ codewords.swapaxes(1, 2)
            return ProductCode(rotated.astype(np.float32), height)

        # Under a random rotation only a pair's angle matters, so synthetic pairs give the collision rate for any data.
        trial_code = sample_code(padded_dim)
        left = _normalize(rng.normal(size=(_TRIAL_PAIRS, padded_dim)))
        orthogonal = rng.normal(size=left.shape)
        orthogonal = _normalize(
            orthogonal - left * (orthogonal * left).sum(1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        collisions = set(zip(*trial_code.decode(left))) & set(
            zip(*trial_code.decode(right))
        )
        collision_prob = len({row for row, _ in collisions}) / (_TRIAL_PAIRS + 1)
        if collision_prob < 0.01:
            raise ValueError(
                f"{self} hardly finds pairs of cosine {min_cosine}; take fewer words or more passes"
            )
        return [
            sample_code(dimensions)
            for _ in range(
                math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            )
        ]


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    filters: CapFilters = CapFilters(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    block_vectors: int = 1000,
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns each row's id, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` (whether the row has
    that id). Vectors that share a filter are linked if their double-precision cosine similarity is at least
    ``min_cosine``. ``n_links`` counts all other rows in the component that meet this threshold. Only vectors with the
    same dimension, and the same label if ``label_col`` is given, are compared.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero or contain a null or
    non-finite value. Duplicate rows link to each other. ``component_id`` is null only if all the component's ids are.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"The cosine must lie between 0 and 1, not {min_cosine}")
    scratch = Scratch(vectors.sparkSession)
    scope = F.col(label_col) if label_col else F.lit(0)
    df = vectors.select(
        F.col(id_col).alias("id"),
        scope.alias("scope"),
        F.col(vector_col).alias("payload"),
    )
    is_finite = F.forall("payload", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = F.isnotnull("scope") & is_finite & F.exists("payload", lambda x: x != 0)
    content_hash = F.unhex(
        F.substring(F.sha2(F.to_json(F.struct("scope", "payload")), 256), 1, 32)
    )
    df = scratch.save(df.withColumn("content", F.when(is_valid, content_hash)))

    deduped = df.where("content IS NOT NULL").groupBy("content")
    deduped = deduped.agg(
        *map(
            F.expr,
            [
                "min(id) id",
                "count(*) n",
                "first(scope) scope",
                "first(payload) payload",
            ],
        )
    )
    nodes = scratch.save(deduped.withColumn("node", F.monotonically_increasing_id()))

    def make_similarity_predicate(payloads: pa.Array):
        unit_vectors = _to_unit_matrix(payloads)
        return (
            lambda left, right: np.vecdot(unit_vectors[left], unit_vectors[right])
            >= min_cosine
        )

    labels = link_postings(
        _build_postings(nodes, filters, min_cosine),
        nodes.select("node", "payload"),
        make_similarity_predicate,
        block_vectors,
    )
    members = scratch.save(
        with_label(nodes.select("node", "content", "id", "n"), labels)
    )
    components = members.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count("*").alias("n_nodes")
    )
    members = members.drop("id").join(scratch.save(components), "label")
    linked = members.where("n_nodes > 1").selectExpr("label AS bucket", "node", "n")
    linked = scratch.save(linked.join(nodes.select("node", "payload"), "node"))
    link_counts = members.join(
        _count_neighbours(linked, min_cosine, block_vectors), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "content", "n - 1 + coalesce(n_near, 0) AS n_links", "component_id"
    )

    result = df.select("id", "content").join(link_counts, "content", "left")
    component_id = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _build_postings(
    nodes: DataFrame, filters: CapFilters, min_cosine: float
) -> DataFrame:
    """Return one ``bucket, node`` row for each filter that a vector passes."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, cached_dim = [], 0
        for batch in batches:
            dims = batch["payload"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                if dim != cached_dim:
                    codes, cached_dim = filters.codes(dim, min_cosine), dim
                for chunk in pa.table(batch.filter(dims == dim)).to_batches(
                    _DECODE_BATCH_SIZE
                ):
                    unit_vectors, keys = _to_unit_matrix(
                        chunk["payload"]
                    ), chunk.select(["node", "space"])
                    matches = [code.decode(unit_vectors) for code in codes]
                    filter_ids = np.concatenate(
                        [ids * len(codes) + i for i, (_, ids) in enumerate(matches)]
                    )
                    rows = keys.take(
                        np.concatenate([row_idx for row_idx, _ in matches])
                    )
                    yield rows.append_column("filter", pa.array(filter_ids))

    vectors = nodes.select(
        "node", F.xxhash64("scope", F.size("payload")).alias("space"), "payload"
    )
    postings = vectors.mapInArrow(decode_batches, "node long, space long, filter long")
    return postings.select(F.xxhash64("space", "filter").alias("bucket"), "node")


def _count_neighbours(
    members: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Compute ``n_near`` for each node: the total row count of the other similar nodes in its bucket.

    Nodes within half the threshold angle of the bucket's centroid are guaranteed to be similar to each other. They form
    the bucket's core and are counted without pairwise comparison.
    """
    scratch = Scratch(members.sparkSession)
    means = (
        members.select("bucket", F.posexplode("payload"))
        .groupBy("bucket", "pos")
        .agg(F.avg("col").alias("x"))
    )
    centroids = means.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("centre")
    )
    norms = F.sqrt(_dot("payload", "payload")) * F.sqrt(_dot("centre", "centre"))
    in_core = norms.between(1e-100, 1e100) & (
        _dot("payload", "centre") > norms * (math.sqrt((1 + min_cosine) / 2) + 1e-9)
    )
    members = (
        members.join(scratch.save(centroids), "bucket")
        .withColumn("in_core", in_core)
        .drop("centre")
    )
    members = scratch.save(members)
    agg_exprs = [
        "count_if(in_core) core_weight",
        "count_if(NOT in_core) rest_weight",
        "sum(IF(in_core, n, 0)) core_rows",
    ]
    members = members.join(
        scratch.save(members.groupBy("bucket").agg(*map(F.expr, agg_exprs))), "bucket"
    )

    def count_tile_neighbours(batch: pa.RecordBatch, tiles: list[Tile]) -> dict:
        unit_vectors = _to_unit_matrix(batch["payload"])
        n = batch["n"].to_numpy()
        n_near = np.zeros(len(batch), np.int64)
        for tile in tiles:
            left = slice(tile.start, tile.guests)
            right = slice(tile.start if tile.diagonal else tile.guests, tile.end)
            is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            is_similar = np.triu(is_similar, 1) if tile.diagonal else is_similar
            n_near[left] += is_similar @ n[right]
            n_near[right] += n[left] @ is_similar
        return {"node": batch["node"], "n_near": n_near}

    tiled = replicate_to_tiles(
        members.where("rest_weight > 0").drop("core_rows"), block_vectors
    )
    pairwise_counts = map_tiles(tiled, count_tile_neighbours, "node long, n_near long")
    core_counts = members.where("in_core").selectExpr("node", "core_rows - n")
    return (
        pairwise_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("n_near").alias("n_near"))
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors into a zero-padded matrix. Scaling first avoids overflow and underflow."""
    ragged = Ragged.of_lists(vectors)
    mask = np.arange(ragged.sizes.max()) < ragged.sizes[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = ragged.values
    return _normalize(matrix / np.abs(matrix).max(1, keepdims=True))


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the inner-product threshold of a cap that covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        np.interp(area_fraction, cumulative_area / cumulative_area[-1], heights)
    )
