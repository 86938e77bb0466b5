import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from eventlearn.llm import jobs, jobs_sql
from eventlearn.llm.embedding_dedup import CapFilters, find_similar_vectors
from eventlearn.llm.tables import SCHEMAS
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    find_matching_pairs,
    run_sql,
    connected_component_ids,
    table,
    with_clashing_columns,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def embeddings():
    """Return a dense cluster with border points, exact duplicates, a chain, pairs above and below the threshold, and noise."""
    rng = np.random.default_rng(1)
    noise = l2_normalize(rng.normal(size=(80, 64)))
    chain = [noise[0]]
    centroid = np.tile(noise[1], (60, 1))
    for _ in range(20):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.95))
    neighbors = [
        rotate_to_cosine(rng, centroid, 0.99),
        rotate_to_cosine(rng, centroid, 0.95),
        centroid[:9],
        3 * noise[2:5],
    ]
    vectors = np.vstack(
        [
            noise,
            chain,
            *neighbors,
            rotate_to_cosine(rng, noise[5:25], 0.935),
            rotate_to_cosine(rng, noise[25:45], 0.925),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).tolist()
    return [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]


def test_decode_matches_brute_force_filter_evaluation():
    code = CapFilters(words=12).codes(20, 0.93)[0]
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(300, 20)))
    first, second, third = vectors @ code.words
    projections = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    ).reshape(300, -1)
    assert sorted(zip(*code.decode(vectors))) == sorted(
        zip(*np.nonzero(projections >= code.height))
    )


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_filter_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    dimensions,
):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.normal(size=(500, dimensions)))
    codes = CapFilters().codes(dimensions, 0.93)

    def compute_collision_rate(paired_vectors):
        collisions = (
            set(zip(*code.decode(vectors))) & set(zip(*code.decode(paired_vectors)))
            for code in codes
        )
        return len({row for shared in collisions for row, _ in shared}) / len(vectors)

    assert compute_collision_rate(rotate_to_cosine(rng, vectors, 0.93)) >= 0.99
    assert compute_collision_rate(rotate_to_cosine(rng, vectors, 0.0)) <= 0.002


def test_degrees_and_components_match_brute_force_with_small_blocks(spark, embeddings):
    items = [(l2_normalize(np.array(vector)), label) for _, vector, label in embeddings]
    edges = find_matching_pairs(
        items, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.93
    )
    degree = Counter(node for edge in edges for node in edge)
    roots = connected_component_ids(len(items), edges)
    result_df = find_similar_vectors(
        table(spark, embeddings, SCHEMAS["embeddings"]),
        label_col="label",
        block_vectors=15,
    )
    assert_rows_equal(
        result_df,
        [(node, degree[node], root, node == root) for node, root in enumerate(roots)],
    )


def test_job_matches_reference_sql_with_invalid_vectors(spark, embeddings, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [
        (-n, *row) for n, row in enumerate(product(edge_cases, (1, 1, None, None)), 1)
    ]
    table(spark, embeddings + rows, SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = jobs.embedding_duplicates(spark, str(tmp_path))
    assert_rows_equal(result_df, run_sql(tmp_path, jobs_sql.EMBEDDING_DUPLICATES))
    assert result_df.where("vec_id < 0 AND n_links > 0").count() == 4


def test_handles_duplicate_rows_null_ids_extreme_magnitudes_and_conflicting_columns(
    spark,
):
    rows = [
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (5, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    expected = [(4, 3, 4, True)] * 2 + [
        (None, 3, 4, False),
        (5, 3, 4, False),
        (None, 0, None, True),
    ]
    assert_rows_equal(find_similar_vectors(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, [], SCHEMAS["embeddings"])).isEmpty()
