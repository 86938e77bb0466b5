"""Hot keys must be distributed across tasks without changing any result."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlearn.functions.sizes import estimate_broadcast_size
from eventlearn.operators import ordered
from eventlearn.operators.skew import find_hot_keys, skew_aware_join
from tests.helpers import (
    assert_rows_equal,
    configured,
    max_partition_size,
    override_limits,
    to_tuples,
)


@pytest.fixture
def rows(spark):
    """Return 30,000 skewed rows. Key 7 and the null key each account for a third of them."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN NULL ELSE id % 997 END AS key"
    )
    return spark.range(0, 30_000, 1, 8).selectExpr(
        key_expr, "id * id AS position", "hash(id) % 100 AS value"
    )


def test_find_hot_keys_returns_only_keys_above_threshold(rows):
    assert_rows_equal(find_hot_keys(rows, ["key"], 1000).keys, [(7,), (None,)])
    assert find_hot_keys(rows, ["key"], 100_000) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(1, 900).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id AS detail"
    )
    with override_limits(spark, rows_per_task=1000):
        assert_rows_equal(
            skew_aware_join(rows, lookup_df, ["key"], how),
            rows.join(lookup_df, "key", how),
        )


def test_skew_aware_join_keeps_hot_key_distributed_across_partitions(spark, rows):
    lookup_df = spark.range(1000).selectExpr("id AS key").hint("merge")
    with override_limits(spark, rows_per_task=1000):
        joined_df = skew_aware_join(rows, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    assert (
        len(
            {partition_id for key, *_, partition_id in to_tuples(joined_df) if key == 7}
        )
        == 8
    )


@pytest.mark.parametrize(
    ("value", "narrow_rows"),
    [
        ("id", 1),
        ("CAST(NULL AS array<string>)", 1),
        ("repeat('é', 60)", 1),
        ("repeat('é', 61)", 2),
        ("sequence(1, 160)", 11),
        ("named_struct('inner', array(binary(space(300)), NULL))", 3),
        ("map(id, space(1000))", 9),
    ],
)
def test_broadcast_size_estimate_scales_with_row_width(spark, value, narrow_rows):
    df = spark.range(5).selectExpr(f"{value} AS `odd.name`")
    assert [estimate_broadcast_size(df), estimate_broadcast_size(df.limit(0))] == [
        5 * narrow_rows,
        0,
    ]


@pytest.mark.parametrize(("width", "broadcast"), [(1, True), (1000, False)])
def test_small_table_with_wide_rows_is_not_broadcast(spark, rows, width, broadcast):
    lookup_df = spark.range(100).selectExpr(
        "id AS position", f"array_repeat(0D, {width}) AS weights"
    )
    no_auto_broadcast = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_auto_broadcast, override_limits(
        spark, rows_per_task=1000, broadcast_rows=100
    ):
        joined_df = skew_aware_join(rows, lookup_df, ["position"])
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == broadcast
        assert joined_df.count() == 10


def test_hot_group_slices_are_bounded_and_ordered(rows):
    hot_keys = find_hot_keys(rows, ["key"], 1000)
    sliced_df = ordered.slice_hot_groups(
        hot_keys.within(rows), hot_keys, ["position"], 1000, rows
    ).where("key = 7")
    slice_stats = sorted(
        to_tuples(
            sliced_df.groupBy(ordered.SLICE).agg(
                F.min("position"), F.max("position"), F.count("*")
            )
        )
    )
    assert max(size for *_, size in slice_stats) < 2000
    assert all(
        earlier[2] < later[1] for earlier, later in zip(slice_stats, slice_stats[1:])
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("rows_per_task", [1000, 10**6], ids=["sliced", "whole"])
def test_running_aggregates_match_plain_window(spark, rows, rows_per_task, descending):
    order_cols = ["value", "position"]
    window = Window.partitionBy("key").orderBy(
        *map(F.desc if descending else F.asc, order_cols)
    )
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*", *[agg_fn("position").over(window) for agg_fn in (F.count, F.min, F.max)]
    )
    aggregates = {
        "n": ordered.running_count(),
        "low": ordered.running_min("position"),
        "high": ordered.running_max("position"),
    }
    if descending:
        aggregates = {
            name: aggregate.backwards() for name, aggregate in aggregates.items()
        }
    with override_limits(spark, rows_per_task=rows_per_task):
        duplicated_df = rows.unionByName(rows)
        result = ordered.with_running_aggregates(
            duplicated_df, ["key"], order_cols, aggregates, distinct=True
        )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("n_rows", [0, 1, 400_000])
def test_rows_are_numbered_across_partitions(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        f"{n_rows} - id AS place", "md5(string(id)) AS ballast"
    )
    numbered_df = ordered.with_global_row_number(df, ["place"], "number")
    assert numbered_df.where("place = number").count() == n_rows
    assert n_rows < 2 or numbered_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("distinct", [False, True])
def test_running_aggregates_sort_partitions_of_bounded_size(spark, rows, distinct):
    with override_limits(spark, rows_per_task=1000, rows_per_partition=1000):
        result = ordered.with_running_aggregates(
            rows,
            ["key"],
            ["position"],
            {"n": ordered.running_count()},
            distinct=distinct,
        )
    assert max_partition_size(result) < 4000
    assert_rows_equal(
        result,
        rows.withColumn(
            "n", F.row_number().over(Window.partitionBy("key").orderBy("position")) - 1
        ),
    )


def test_shuffle_join_sorts_partitions_of_bounded_size(spark, rows):
    lookup_df = spark.range(30_000).selectExpr("id * id AS position").hint("merge")
    with override_limits(
        spark, rows_per_task=1000, rows_per_partition=2000, broadcast_rows=10
    ):
        joined_df = skew_aware_join(rows, lookup_df, ["position"])
    assert max_partition_size(joined_df) < 3000
    assert_rows_equal(joined_df.select(rows.columns), rows)
