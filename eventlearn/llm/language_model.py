"""Train a word-level language model on a full corpus and score texts with it.

    P(word | history) = P(class | history) * P(group | class, history) * P(word | group)

The first two factors come from a fixed-size maximum-entropy model (``maxent``), and the third from exact token counts.
Only the most frequent tokens' counts are broadcast; rare tokens cannot be hot keys, so they are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.llm.columns import unique_column_name
from eventlearn.llm.fitting import select_most_frequent
from eventlearn.llm.maxent import (
    N_GROUPS,
    WIDTH,
    MaxEnt,
    Tokens,
    group_bounds,
    assign_groups,
)
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tasks import map_blocks, to_struct_array, text_blocks
from eventlearn.operators.sharing import share
from eventlearn.sources.folders import Scratch

_TOKENS_PER_COUNT_BATCH = 2_000_000

# Approximate cap on the tokens a task trains on before its updates are merged, which bounds the cost of a task retry.
_TOKENS_PER_SHARD = 100_000_000

# Weight updates are shuffled and averaged in slices of this many rows.
_SLICE_ROWS = 512


@dataclass(frozen=True)
class Scorer:
    """The size-bounded part of a model. A group's mass is its add-one token counts plus its share of the OOV token."""

    maxent: MaxEnt
    group_masses: np.ndarray
    common_hashes: np.ndarray
    common_counts: np.ndarray

    @cached_property
    def _common(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.common_hashes), np.append(
            np.log10(self.common_counts + 1), 0
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute each text's partial score, which excludes the counts of the tokens returned in ``rare``."""
        tokens, (common_index, log_counts) = (
            Tokens.of(Ragged.of_texts(texts)),
            self._common,
        )
        hashes = tokens.hashes.like(tokens.hashes.values.view(np.int64))
        groups = assign_groups(self.maxent.bounds, tokens.prefixes)
        log_per_count = (
            self.maxent.log_chances(tokens, groups) / math.log(10)
            - np.log10(self.group_masses)[groups]
        )
        positions = common_index.get_indexer(hashes.values)
        rare_hashes = hashes.where(positions < 0)
        rare_tokens = to_struct_array(
            hash=rare_hashes.values,
            prefix=tokens.prefixes[positions < 0].view(np.int64),
        )
        return to_struct_array(
            n_tokens=hashes.sizes,
            log_counts=hashes.like(log_counts[positions]).sums(),
            log_per_count=hashes.like(log_per_count).sums(),
            rare=pa.ListArray.from_arrays(
                pa.array(rare_hashes.offsets, pa.int32()), rare_tokens
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``n_tokens`` tokens. ``counts`` has ``hash, prefix, n`` for the ``n_distinct`` unique ones."""

    scorer: Scorer
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    rounds: int = 3,
    hash_bits: int = 14,
    common_tokens: int = 1 << 19,
) -> LanguageModel:
    """Count all tokens, then train for one epoch, split into ``rounds`` rounds over disjoint subsets of the texts.

    In each round, every task runs gradient descent on its partition, and the updates are averaged, weighted by example
    count. Tokens are a text's ASCII-lowercased words plus an end-of-text token. Null texts are treated as empty, rows
    are not deduplicated, and a model trained on no texts treats every token as unknown with probability 1.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_batch_tokens, "hash long, prefix long, n long"
    )
    counts = Scratch(docs.sparkSession).save(
        partial_counts.groupBy("hash", "prefix").agg(F.sum("n").alias("n"))
    )
    top_tokens = select_most_frequent(counts, "n", common_tokens)
    bounds = group_bounds(
        top_tokens["prefix"].to_numpy().view(np.uint64), top_tokens["n"].to_numpy()
    )

    group_tokens, group_distinct = _group_sizes(counts, bounds)
    masses = group_tokens + group_distinct + 1 / N_GROUPS
    n_tokens = int(group_tokens.sum())
    maxent = MaxEnt.untrained(bounds, masses, hash_bits)
    n_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        n_tokens // rounds // _TOKENS_PER_SHARD,
    )
    for round_idx in range(rounds):
        maxent = _train_round(
            texts.where(F.pmod(F.xxhash64("text"), rounds) == round_idx).coalesce(
                n_shards
            ),
            maxent,
        )
    scorer = Scorer(
        maxent, masses, top_tokens["hash"].to_numpy(), top_tokens["n"].to_numpy()
    )
    return LanguageModel(scorer, counts, n_tokens, int(group_distinct.sum()))


def score_texts(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` comes from the full model. ``base_score`` comes from an add-one unigram baseline, for measuring the gain
    from context. A null or empty text has only the end-of-text token.
    """
    spark, row_id_col, partial_col, rare_col = docs.sparkSession, *(
        unique_column_name(docs, prefix) for prefix in ("row", "part", "rare")
    )
    scorer = share(spark, model.scorer)
    schema = "n_tokens long, log_counts double, log_per_count double, rare array<struct<hash: long, prefix: long>>"
    scored = docs.withColumn(
        partial_col,
        map_blocks(text_col, lambda texts: scorer.value.score(texts), schema),
    )
    scored = Scratch(spark).save(
        scored.drop(text_col).withColumn(row_id_col, F.monotonically_increasing_id())
    )

    rare_counts = scored.select(row_id_col, F.inline(f"{partial_col}.rare")).join(
        model.counts.hint("shuffle_hash"), ["hash", "prefix"]
    )
    rare_counts = rare_counts.groupBy(row_id_col).agg(
        F.expr("struct(count(*) AS n, sum(log10(n + 1)) AS log_counts)").alias(rare_col)
    )
    n_tokens = F.col(f"{partial_col}.n_tokens")
    log_counts = F.col(f"{partial_col}.log_counts") + F.coalesce(
        f"{rare_col}.log_counts", F.lit(0.0)
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_tokens
        - F.size(f"{partial_col}.rare")
        + F.coalesce(f"{rare_col}.n", F.lit(0)),
        "base_score": log_counts
        - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1),
        "score": log_counts + F.col(f"{partial_col}.log_per_count"),
    }
    return (
        scored.join(rare_counts, row_id_col, "left")
        .withColumns(scores)
        .drop(row_id_col, partial_col, rare_col)
    )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[Tokens]) -> pa.RecordBatch:
        token_ids, hashes = pd.factorize(
            np.concatenate([tokens.hashes.values for tokens in buffer]),
            size_hint=1 << 18,
        )
        prefixes = np.empty_like(hashes)
        prefixes[token_ids] = np.concatenate([tokens.prefixes for tokens in buffer])
        key_columns = {"hash": hashes.view(np.int64), "prefix": prefixes.view(np.int64)}
        return pa.record_batch(key_columns | {"n": np.bincount(token_ids)})

    buffer = []
    for block in text_blocks(batches):
        buffer.append(Tokens.of(block))
        if sum(len(tokens.prefixes) for tokens in buffer) >= _TOKENS_PER_COUNT_BATCH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _group_sizes(counts: DataFrame, bounds: np.ndarray) -> np.ndarray:
    """Return the total and distinct token counts for each group."""

    def to_groups(prefixes: pa.Array) -> pa.Array:
        return pa.array(assign_groups(bounds, prefixes.to_numpy().view(np.uint64)))

    grouped = counts.select(
        F.arrow_udf(to_groups, "long")("prefix").alias("group"), "n"
    ).groupBy("group")
    sizes = np.zeros((2, N_GROUPS), np.int64)
    for group, *size in grouped.agg(F.sum("n"), F.count("*")).collect():
        sizes[:, group] = size
    return sizes


def _train_round(texts: DataFrame, initial_model: MaxEnt) -> MaxEnt:
    """Run one round of iterative parameter mixing."""
    shared_model = share(texts.sparkSession, initial_model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = shared_model.value
        model = replace(
            base_model, weights=base_model.weights.copy(), seen=base_model.seen.copy()
        )
        for block in text_blocks(batches):
            model.learn(Tokens.of(block))
        for offset in range(0, len(model.seen), _SLICE_ROWS):
            rows = slice(offset, offset + _SLICE_ROWS)
            if (example_counts := model.seen[rows] - base_model.seen[rows]).any():
                yield _serialize_update(
                    offset,
                    example_counts,
                    model.weights[rows] - base_model.weights[rows],
                )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts, weighted_sum = 0, 0.0
        for offset, example_counts, delta in (
            update for batch in batches for update in _deserialize_updates(batch)
        ):
            total_counts = total_counts + example_counts
            weighted_sum = weighted_sum + delta * example_counts[:, None]
        yield _serialize_update(
            offset, total_counts, weighted_sum / np.maximum(total_counts, 1)[:, None]
        )

    schema = "first long, examples binary, change binary"
    updates = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("first")
        .applyInArrow(average_updates, schema)
        .toArrow()
    )
    shared_model.destroy()
    updated_model = replace(
        initial_model,
        weights=initial_model.weights.copy(),
        seen=initial_model.seen.copy(),
    )
    for offset, example_counts, delta in _deserialize_updates(updates):
        updated_model.seen[offset : offset + len(example_counts)] += example_counts
        updated_model.weights[offset : offset + len(example_counts)] += delta
    return updated_model


def _serialize_update(
    offset: int, example_counts: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    arrays = {"examples": example_counts, "change": delta.astype(np.float16)}
    return pa.record_batch(
        {"first": [offset]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _deserialize_updates(
    updates: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for offset, example_counts, delta in zip(*updates.columns):
        delta = np.frombuffer(delta.as_py(), np.float16).reshape(-1, WIDTH)
        yield offset.as_py(), np.frombuffer(example_counts.as_py(), np.int64), delta
