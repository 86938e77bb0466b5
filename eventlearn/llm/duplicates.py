"""Cluster near-duplicate documents: find candidates with a MinHash index, then verify them on full shingle sets."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.llm.columns import unique_column_name
from eventlearn.llm.components import with_label
from eventlearn.llm.linking import link_groups, link_postings
from eventlearn.llm.minhash import MinHash, hamming_distance
from eventlearn.llm.ragged import Ragged, matrix_to_binary
from eventlearn.llm.tasks import map_blocks, to_struct_array
from eventlearn.llm.words import GOLDEN_GAMMA, mix64
from eventlearn.operators.skew import skew_aware_join
from eventlearn.sources.folders import Scratch

# Per-document overhead, in shingles, added when sizing blocks of texts.
_SHINGLES_PER_DOCUMENT = 500


@dataclass(frozen=True)
class SignatureIndex:
    """LSH index over MinHash signatures.

    Two texts are a candidate pair if their signatures match at every position of one of ``keys`` and are within Hamming
    distance ``radius``. They are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    """

    minhash: MinHash
    keys: Sequence[Sequence[int]]
    radius: int
    similarity: float

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = self.minhash.sets(texts)
        set_keys = pa.array(
            [hashlib.sha256(sets[row]).digest()[:16] for row in range(len(sets))],
            pa.binary(),
        )
        return to_struct_array(
            n_shingles=sets.sizes,
            set_key=set_keys,
            signature=matrix_to_binary(self.minhash.sign(sets)),
        )

    def buckets(self, signatures: pa.Array) -> pa.Array:
        minhashes = self.minhash.unpack(signatures).T.astype(np.uint64, order="C")
        seeds = mix64(np.arange(1, len(self.keys) + 1, dtype=np.uint64))
        buckets = np.repeat(seeds[:, None], len(signatures), axis=1)
        for bucket, positions in zip(buckets, self.keys):
            for position in positions:
                bucket += minhashes[position]
                bucket *= GOLDEN_GAMMA
        return Ragged(
            buckets.T.ravel().view(np.int64),
            len(self.keys) * np.arange(len(signatures) + 1),
        ).to_lists()

    def within_radius(self, signatures: pa.Array):
        minhashes = self.minhash.unpack(signatures)
        return (
            lambda left, right: hamming_distance(minhashes[left], minhashes[right])
            <= self.radius
        )

    def confirmed(self, texts: pa.Array):
        sets = self.minhash.sets(texts)
        minhashes = self.minhash.sign(sets)
        sizes = sets.sizes
        threshold = Fraction(self.similarity).limit_denominator()
        codes, shingles = pd.factorize(sets.values)
        encoded_sets = sets.like(codes)
        membership = np.zeros(len(shingles), np.int32)

        def verify_candidates(row: int, other_rows: np.ndarray) -> np.ndarray:
            is_match = (
                hamming_distance(minhashes[row], minhashes[other_rows]) <= self.radius
            )
            candidates = encoded_sets.take(other_rows[is_match])
            membership[encoded_sets[row]] = 1
            intersection = (
                candidates.like(membership[candidates.values])
                .sums(np.int32)
                .astype(np.int64)
            )
            membership[encoded_sets[row]] = 0
            union = sizes[row] + candidates.sizes - intersection
            is_match[is_match] = (
                threshold.denominator * intersection >= threshold.numerator * union
            )
            return is_match

        return verify_candidates


class Duplicates:
    """Clusters of near-duplicate documents in a DataFrame.

    Documents with identical shingle sets are collapsed into one node before indexing. Texts are scanned twice, to
    compute signatures and to verify candidates, and only candidate texts are compared. Each task compares two blocks at
    a time, each of up to roughly ``block_documents`` documents (fewer if they are long).
    """

    def __init__(
        self,
        docs: DataFrame,
        index: SignatureIndex,
        id_col: str,
        text_col: str,
        block_documents: int,
    ):
        self._docs, self._id_col = docs, id_col
        self._row_key = _row_key(id_col, text_col)
        scratch = Scratch(docs.sparkSession)
        sketch = map_blocks(
            text_col, index.sketch, "n_shingles long, set_key binary, signature binary"
        )
        sketches = docs.select(
            F.col(id_col).alias("id"),
            self._row_key.alias("row_key"),
            sketch.alias("sketch"),
        )
        sketches = scratch.save(sketches.select("id", "row_key", "sketch.*"))

        representative = F.min(
            F.struct(F.isnull("id").alias("unnamed"), "id", "row_key")
        ).alias("first")
        unique_sets = (
            sketches.where("n_shingles > 0")
            .groupBy("set_key", "n_shingles", "signature")
            .agg(representative)
        )
        nodes = scratch.save(
            unique_sets.withColumn("node", F.monotonically_increasing_id())
        )

        buckets = nodes.select(
            "node",
            map_blocks("signature", index.buckets, "array<long>").alias("buckets"),
        )
        postings = buckets.select(F.explode("buckets").alias("bucket"), "node")
        signatures = nodes.selectExpr("node", "signature AS payload")
        candidate_labels = link_postings(
            postings, signatures, index.within_radius, block_documents
        )

        candidates = scratch.save(_bucket_candidates(nodes, candidate_labels))
        texts = docs.select(
            self._row_key.alias("row_key"), F.col(text_col).alias("payload")
        )
        texts = skew_aware_join(
            texts,
            candidates,
            ["row_key"],
            table_rows=candidates.count(),
            sample_from=sketches,
        )
        texts = scratch.save(texts.drop("row_key").dropDuplicates(["node"]))
        labels = link_groups(
            texts, index.confirmed, block_documents * _SHINGLES_PER_DOCUMENT
        )
        scratch.release(candidates, texts)

        labelled = with_label(nodes.select("node", "set_key", "first"), labels)
        representatives = scratch.save(
            labelled.groupBy("label").agg(F.min("first").alias("first"))
        )
        clusters = (
            labelled.drop("first")
            .join(representatives, "label")
            .select("set_key", "first")
        )
        self._rows = sketches.drop("signature").join(clusters, "set_key", "left")

    def classes(self) -> DataFrame:
        """Return each input row's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

        ``kept`` is true when the id equals ``component_id``, so it is set on every row sharing the smallest id. A text
        without words forms a singleton cluster. ``component_id`` is null only if the cluster has no non-null id.
        """
        component_id = F.when(F.col("n_shingles") > 0, F.col("first.id")).otherwise(
            F.col("id")
        )
        is_kept = F.col("id").eqNullSafe(component_id)
        return self._rows.select(
            F.col("id").alias(self._id_col),
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest id per cluster and all rows without words."""
        key = unique_column_name(self._docs, "row_key")
        is_representative = (F.col("row_key") == F.col("first.row_key")).alias("stays")
        key_counts = (
            self._rows.where("n_shingles > 0")
            .groupBy(F.col("row_key").alias(key), is_representative)
            .count()
        )
        duplicates = Scratch(self._docs.sparkSession).save(
            key_counts.where("NOT stays OR count > 1")
        )
        keyed = self._docs.withColumn(key, self._row_key)
        repeated = duplicates.where("stays").select(key)
        result = skew_aware_join(
            keyed,
            duplicates.select(key),
            [key],
            "left_anti",
            table_rows=duplicates.count(),
        )
        if n_repeated := repeated.count():
            deduped = skew_aware_join(
                keyed, repeated, [key], "left_semi", table_rows=n_repeated
            ).dropDuplicates([key])
            result = result.union(deduped)
        return result.drop(key)


def _row_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text into a row key that distinguishes rows even when ids are duplicated or null."""
    hash_input = F.concat(F.to_json(F.struct(id_col)), F.coalesce(text_col, F.lit("")))
    return F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))


def _bucket_candidates(nodes: DataFrame, candidate_labels: DataFrame) -> DataFrame:
    """Return the nodes that belong to a candidate pair, bucketed so that both nodes of each pair share a bucket."""
    members = candidate_labels.union(
        candidate_labels.select("label", "label").distinct()
    ).toDF("node", "bucket")
    weighted = nodes.selectExpr(
        "node", "first.row_key", f"n_shingles + {_SHINGLES_PER_DOCUMENT} AS weight"
    )
    scratch = Scratch(nodes.sparkSession)
    members = scratch.save(members.join(weighted, "node"))
    return members.join(
        scratch.save(
            members.groupBy("bucket").agg(F.sum("weight").alias("bucket_weight"))
        ),
        "bucket",
    )
