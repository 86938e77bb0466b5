"""Order-dependent computations on groups of any size.

A window function processes each group in a single task. Here hot groups are first split into slices
of consecutive rows. Each slice is computed independently, then combined with a one-row aggregate of
the preceding slices. The partition count scales with the row count to keep each task's sort bounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlearn.operators.skew import (
    HotKeys,
    KeyCounts,
    estimate_key_counts,
    repartition_if_large,
)
from eventlearn.settings import ROWS_PER_TASK
from eventlearn.sources.folders import Scratch, checkpoint

SLICE = "_slice"

# Caps the number of slice boundaries to bound the broadcasts below. Larger inputs get larger slices.
MAX_CUTS = 200_000


def _broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a broadcast table with null-safe equality, so null keys form a group as they do in a window."""
    aliases = {key: f"_own_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(aliases)), condition, "left"
    ).drop(*aliases.values())


def slice_hot_groups(
    hot_df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    rows_per_task: int,
    sample_from: DataFrame,
) -> DataFrame:
    """Materialize the rows of hot groups with a ``SLICE`` number that increases in each group's sort order.

    Slice boundaries are sampled at random from ``sample_from``. Slice sizes therefore vary, so the
    target average is a quarter of ``rows_per_task``.
    """
    scratch = Scratch(hot_df.sparkSession)
    keys = hot_keys.keys.columns
    sort_key = f"struct({', '.join(order_by)}) AS _position"
    n_samples = min(4 * hot_keys.n_rows // rows_per_task, MAX_CUTS // 2)
    limit = min(2 * n_samples + 32, MAX_CUTS)
    sample = hot_keys.within(
        sample_from.selectExpr(*keys, sort_key).sample(
            min(1.0, n_samples / hot_keys.n_rows), seed=2
        )
    )
    boundaries = (
        sample.limit(limit)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_set(_position)) AS _cuts"))
    )

    sliced_df = _broadcast_left_join(hot_df, scratch.save(boundaries), keys).selectExpr(
        "*", sort_key, f"0 AS {SLICE}"
    )
    # Binary search for the number of boundaries at or before the row, one bit at a time.
    for step in (1 << bit for bit in reversed(range(limit.bit_length()))):
        slice_expr = (
            f"{SLICE} + IF(get(_cuts, {SLICE} + {step - 1}) <= _position, {step}, 0)"
        )
        sliced_df = sliced_df.withColumn(SLICE, F.expr(slice_expr))
    return scratch.save(sliced_df.select(*hot_df.columns, SLICE))


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` whose partial results can be merged across row ranges."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column | str, Column | str], Column]
    descending: bool = False

    def backwards(self) -> "Running":
        """Return this aggregate in descending order, so that it covers the rows after each row."""
        return replace(self, descending=True)

    def over_earlier(
        self, value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(F.desc if self.descending else F.asc, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def running_sum(value: Column | str) -> Running:
    """Return a running sum over preceding rows, which is 0 for a group's first row."""
    return Running(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_count() -> Running:
    return running_sum(F.lit(1))


def running_min(value: Column | str) -> Running:
    """Return a running minimum over preceding rows, which is null for a group's first row."""
    return Running(value, F.min, F.least)


def running_max(value: Column | str) -> Running:
    """Return a running maximum over preceding rows, which is null for a group's first row.

    For a struct that starts with the sort columns, this gives the previous row.
    """
    return Running(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, Running],
    *,
    distinct: bool = False,
    group_rows: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of ``aggs``, computed over the rows strictly before each row in its group.

    ``order_by`` must be unique within a group, after deduplication if ``distinct`` is set. Hot key
    detection runs unless ``group_rows``, an upper bound on group size, rules out hot groups.
    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same key and sort columns
    as ``sample_from``. ``df`` is then computed only once.
    """
    rows_per_task = ROWS_PER_TASK.get(df.sparkSession)
    sample_from = df if sample_from is None else sample_from
    counts = (
        estimate_key_counts(sample_from, keys)
        if group_rows is None or group_rows > rows_per_task
        else KeyCounts()
    )
    hot_keys = counts.hot(df.sparkSession)
    if hot_keys is not None and sample_from is not df:
        df = Scratch(df.sparkSession).save(df)

    def add_aggregates(
        input_df: DataFrame,
        partition_by: Sequence[str],
        get_offset: Callable[[str], Column],
    ) -> DataFrame:
        exprs = {
            name: agg.combine(
                agg.over_earlier(agg.value, partition_by, order_by), get_offset(name)
            )
            for name, agg in aggs.items()
        }
        return input_df.withColumns(exprs).select(*df.columns, *aggs)

    non_hot_df, n_non_hot = (
        (df, counts.n_rows)
        if hot_keys is None
        else (hot_keys.outside(df), counts.n_rows - hot_keys.n_rows)
    )
    non_hot_df = repartition_if_large(
        non_hot_df.repartition(*keys) if distinct else non_hot_df, keys, n_non_hot
    )
    non_hot_df = add_aggregates(
        non_hot_df.distinct() if distinct else non_hot_df, keys, lambda _: F.lit(None)
    )
    if hot_keys is None:
        return non_hot_df

    # Duplicate rows cannot be split across slices, so deduplicate before any shuffle by group.
    hot_df = (
        repartition_if_large(
            hot_keys.within(df), [*keys, *order_by], hot_keys.n_rows
        ).distinct()
        if distinct
        else hot_keys.within(df)
    )
    sliced_df = slice_hot_groups(hot_df, hot_keys, order_by, rows_per_task, sample_from)
    slice_keys = [*keys, SLICE]
    slice_totals = sliced_df.groupBy(*slice_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
    )
    offsets = [
        agg.over_earlier(name, keys, [SLICE]).alias(f"_{name}")
        for name, agg in aggs.items()
    ]
    partitioned_df = repartition_if_large(
        sliced_df.repartition(*slice_keys), slice_keys, hot_keys.n_rows
    )
    with_offsets = _broadcast_left_join(
        partitioned_df, slice_totals.select(*slice_keys, *offsets), slice_keys
    )
    return non_hot_df.unionByName(
        add_aggregates(with_offsets, slice_keys, lambda name: F.col(f"_{name}"))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort a DataFrame globally and number its rows from 1. The result stays sorted within and across partitions.

    A row's number is its position in its range partition plus the sizes of the preceding partitions.
    Checkpointing fixes both, so the numbering is deterministic across task retries.
    """
    sorted_df = checkpoint(df.orderBy(*order_by))
    sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    # The low 33 bits of the generated ID hold the row index within the partition.
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_expr} + monotonically_increasing_id() % {2**33}")
    )


def weighted_median(
    counts: DataFrame, keys: Sequence[str], group_rows: int | None = None
) -> DataFrame:
    """Compute exact weighted medians from ``counts``, which has one row per group and ``x``, with its ``weight``.

    ``n`` is the group's total weight. The result has ``median``, which averages the two middle
    values, and ``n_left``, the weight at or below it.
    """
    cumulative_df = with_running_aggregates(
        counts, keys, ["x"], {"below": running_sum("weight")}, group_rows=group_rows
    )
    middle_df = cumulative_df.where("2 * below <= n AND 2 * (below + weight) >= n")
    # The midpoint of two adjacent doubles can round to the upper one, which must stay on the right of the split.
    midpoint = "min(x) / 2 + max(x) / 2"
    return middle_df.groupBy(*keys).agg(
        F.expr(
            f"IF({midpoint} < max(x), greatest({midpoint}, min(x)), min(x)) AS median"
        ),
        F.expr("min(below + weight) AS n_left"),
    )
