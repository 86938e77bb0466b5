"""Skew-aware joins for data in which a few keys account for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Here one
side is nearly always an aggregate on the join key, so skew has to be handled explicitly.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.sizes import estimate_broadcast_size
from eventlearn.settings import (
    BROADCAST_ROWS,
    ROWS_PER_PARTITION,
    ROWS_PER_TASK,
    get_shuffle_partitions,
)
from eventlearn.sources.folders import Scratch

# At most this many of the most frequent keys are treated as hot; any other key has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key that exactly fills one task.
_SAMPLED_PER_TASK = 20

# Skip sampling for input smaller than this many bytes times the rows per task: 4 MB by default.
_SMALL_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class HotKeys:
    """A fixed list of at most ``MAX_HOT_KEYS`` keys and their estimated total row count."""

    keys: DataFrame
    n_rows: int

    def within(self, df: DataFrame) -> DataFrame:
        return self._match(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return self._match(df, "left_anti")

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner", n_rows: int = 0
    ) -> DataFrame:
        """Join hot keys by broadcasting only their lookup rows, and all other keys with a shuffle join.

        ``n_rows`` is the approximate row count of ``df``, if known.
        """
        non_hot_df = repartition_if_large(
            self.outside(df), self.keys.columns, n_rows - self.n_rows
        )
        joined_df = non_hot_df.join(lookup_df, self.keys.columns, how)
        return joined_df.unionByName(
            self.within(df).join(
                F.broadcast(self.within(lookup_df)), self.keys.columns, how
            )
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        conditions = [
            df[name].eqNullSafe(self.keys[name]) for name in self.keys.columns
        ]
        return df.join(F.broadcast(self.keys), conditions, how)


@dataclass(frozen=True)
class KeyCounts:
    """Sample-based estimates of a table's row count and the ``sizes`` of its ``large`` keys, largest first."""

    n_rows: int = 0
    large: pa.Table | None = None
    sizes: Sequence[float] = ()

    def hot(
        self, spark: SparkSession, n_partitions: int | None = None
    ) -> HotKeys | None:
        """Return the large keys that exceed the average partition size, estimating ``n_partitions`` if omitted."""
        n_partitions = n_partitions or max(
            estimate_num_partitions(spark, self.n_rows), get_shuffle_partitions(spark)
        )
        sizes = [size for size in self.sizes if size > self.n_rows / n_partitions]
        return (
            HotKeys(spark.createDataFrame(self.large[: len(sizes)]), int(sum(sizes)))
            if sizes
            else None
        )


def _is_small(df: DataFrame, rows_per_task: int) -> bool:
    """Check whether ``df`` is small according to the optimizer's size estimate, which is based on file sizes."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes < _SMALL_BYTES_PER_ROW * rows_per_task


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive processing if the input files are too few or too small to use the cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def count_if_large(df: DataFrame) -> int:
    """Return the row count, or 0 if the input is too small to justify a Spark job."""
    return 0 if _is_small(df, ROWS_PER_TASK.get(df.sparkSession)) else df.count()


def estimate_key_counts(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> KeyCounts:
    """Estimate the total row count and the row count of each key that exceeds ``rows_per_task``.

    Runs one job over a small sample of the key columns, unless the input is small or streaming.
    Sampling only determines the execution strategy for each key; all rows are processed either way.
    """
    default_rows_per_task = ROWS_PER_TASK.get(df.sparkSession)
    rows_per_task = rows_per_task or default_rows_per_task
    if df.isStreaming or _is_small(df, min(rows_per_task, default_rows_per_task)):
        return KeyCounts()
    fraction = min(1.0, _SAMPLED_PER_TASK / min(rows_per_task, default_rows_per_task))
    sample = df.select(*keys).sample(fraction, seed=1)
    # The empty grouping set adds a grand total row, which sorts first.
    counts = sample.groupingSets([list(keys), []], *keys).agg(
        F.expr("count(*) AS _n"), F.expr("grouping_id() AS _all")
    )
    large_keys = counts.where(f"_all > 0 OR _n > {fraction * rows_per_task}").orderBy(
        F.desc("_all"), F.desc("_n")
    )
    top_counts = large_keys.limit(1 + MAX_HOT_KEYS).toArrow()
    total, *sizes = [n / fraction for n in top_counts["_n"].to_pylist()] or [0]
    return KeyCounts(math.ceil(total), top_counts[1:].select(list(keys)), sizes)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> HotKeys | None:
    """Return the keys that exceed both ``rows_per_task`` and the average shuffle partition size, or None."""
    return estimate_key_counts(df, keys, rows_per_task).hot(
        df.sparkSession, get_shuffle_partitions(df.sparkSession)
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    return math.ceil(n_rows / ROWS_PER_PARTITION.get(spark))


def _exceeds_shuffle_capacity(spark: SparkSession, n_rows: int) -> bool:
    """Check whether ``n_rows`` needs more partitions than a default shuffle, which AQE may coalesce to one per core."""
    return estimate_num_partitions(spark, n_rows) > min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def repartition_if_large(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` to bound partition size before a sort, join or aggregation.

    Returns ``df`` unchanged if Spark's default shuffle is sufficient.
    """
    spark = df.sparkSession
    return (
        df.repartition(estimate_num_partitions(spark, n_rows), *keys)
        if _exceeds_shuffle_capacity(spark, n_rows)
        else df
    )


def repartition_for_aggregation(
    df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    sample_from: DataFrame,
) -> DataFrame:
    """Like ``repartition_if_large``, for aggregations with nearly as many groups as rows, except within hot keys.

    Map-side aggregation would hold most of an input split in memory, so it is applied only to hot keys,
    using ``pre_aggregate``, which must return fewer rows with the same columns.
    """
    counts = estimate_key_counts(sample_from, keys)
    if _exceeds_shuffle_capacity(df.sparkSession, counts.n_rows) and (
        hot_keys := counts.hot(df.sparkSession)
    ):
        df = hot_keys.outside(df).unionByName(pre_aggregate(hot_keys.within(df)))
    return repartition_if_large(df, keys, counts.n_rows)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup_df``, which has only a few rows per join key.

    The lookup table is materialized and measured, unless the caller passes ``table_rows``, a known
    upper bound on its ``estimate_broadcast_size``. A small table is then broadcast in full; for a
    large one, only the rows of hot keys are broadcast.

    ``sample_from`` is a DataFrame with the same keys that is cheaper to scan than ``df``. Streams
    cannot be sampled, so to handle their hot keys, join each micro-batch instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    spark, keys = df.sparkSession, list(keys)
    sample_from = df if sample_from is None else sample_from
    if table_rows is None:
        if df.isStreaming or _is_small(sample_from, ROWS_PER_TASK.get(spark)):
            return df.join(lookup_df, keys, how)
        lookup_df = Scratch(spark).save(lookup_df)
        table_rows = estimate_broadcast_size(lookup_df)
    if table_rows <= BROADCAST_ROWS.get(spark):
        return df.join(F.broadcast(lookup_df), keys, how)
    counts = KeyCounts() if df.isStreaming else estimate_key_counts(sample_from, keys)
    if hot_keys := counts.hot(spark):
        return hot_keys.join(df, lookup_df, how, counts.n_rows)
    return repartition_if_large(df, keys, counts.n_rows).join(lookup_df, keys, how)
