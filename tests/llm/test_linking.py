import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from eventlearn.llm.components import connected_components, with_label
from eventlearn.llm.linking import link_groups, link_postings
from eventlearn.llm.ragged import Ragged
from eventlearn.llm.tiles import replicate_to_tiles
from tests.helpers import assert_rows_equal, configured, override_limits
from tests.llm.corpus import find_matching_pairs, connected_component_ids, table


def labels(n_nodes, edges):
    return [
        (node, root)
        for node, root in enumerate(connected_component_ids(n_nodes, edges))
        if node != root
    ]


def within(max_distance):
    def make_predicate(payloads):
        positions = Ragged.of_lists(payloads).values
        return (
            lambda left, right: np.abs(positions[left] - positions[right])
            <= max_distance
        )

    return make_predicate


@pytest.mark.parametrize(
    "rows_per_task", [10_000, 40], ids=["one round", "several rounds"]
)
def test_connected_components_with_long_path_star_self_loop_and_reversed_edges(
    spark, rows_per_task
):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    with override_limits(spark, rows_per_task=rows_per_task):
        assert_rows_equal(
            connected_components(table(spark, edges, "a long, b long")),
            labels(303, edges),
        )


@pytest.mark.parametrize(("n_core", "n_rest"), [(0, 3), (2, 2), (90, 3), (30, 40)])
def test_tiles_cover_each_non_core_pair_exactly_once(spark, n_core, n_rest):
    members = [
        (7, node, node < n_core, n_core, n_rest) for node in range(n_core + n_rest)
    ]
    schema = (
        "bucket long, node long, in_core boolean, core_weight long, rest_weight long"
    )
    tiled_rows = (
        replicate_to_tiles(table(spark, members, schema), 10).sort("node").collect()
    )
    pair_counts = Counter(
        (a.node, b.node)
        for a, b in combinations(tiled_rows, 2)
        if (a.block, a.other_block) == (b.block, b.other_block)
        and (a.guest != b.guest or (not a.guest and a.block == a.other_block))
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(len(members)), 2) if pair[1] >= n_core
    )
    assert (
        max(Counter((row.block, row.other_block) for row in tiled_rows).values()) <= 35
    )


def test_skewed_and_split_buckets_match_brute_force_components(spark):
    rng = random.Random(2)
    nodes = [
        (rng.randrange(600), {rng.randrange(3), rng.randrange(3, 60)})
        for _ in range(240)
    ]
    expected = labels(
        240,
        find_matching_pairs(nodes, lambda a, b: a[1] & b[1] and abs(a[0] - b[0]) <= 6),
    )
    postings = [
        (bucket, node) for node, (_, buckets) in enumerate(nodes) for bucket in buckets
    ]
    payloads_df = table(
        spark,
        [(node, [position]) for node, (position, _) in enumerate(nodes)],
        "node long, payload array<long>",
    )
    with override_limits(spark, rows_per_task=60), configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert_rows_equal(
            link_postings(
                table(spark, postings, "bucket long, node long"),
                payloads_df,
                within(6),
                10,
            ),
            expected,
        )


def test_link_groups_merges_transitively_across_blocks(spark):
    positions = random.Random(3).sample(range(150), 120)
    members = [
        (1, node, [position], 1, len(positions))
        for node, position in enumerate(positions)
    ]
    schema = (
        "bucket long, node long, payload array<long>, weight long, bucket_weight long"
    )
    expected = labels(120, find_matching_pairs(positions, lambda a, b: abs(a - b) <= 1))
    assert_rows_equal(
        link_groups(table(spark, members, schema), within(1), 10), expected
    )


def test_near_duplicates_are_joined_once_across_shared_buckets(spark, monkeypatch):
    join_row_counts = []
    monkeypatch.setattr(
        "eventlearn.llm.linking.with_label",
        lambda df, labels_df: join_row_counts.append(df.count())
        or with_label(df, labels_df),
    )
    postings_df = table(
        spark,
        [(bucket, node) for bucket in range(30) for node in range(42)],
        "bucket long, node long",
    )
    payloads_df = table(
        spark,
        [(node, [100 * (node >= 40)]) for node in range(42)],
        "node long, payload array<long>",
    )
    assert_rows_equal(
        link_postings(postings_df, payloads_df, within(1), 10),
        [*((node, 0) for node in range(1, 40)), (41, 40)],
    )
    assert join_row_counts == [42]
