import math
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import create_large_table_session
from tests.llm.helpers import find_connected_components, create_df, read_parquet_rows
from threadlake.llm import embedding_dedup, jobs
from threadlake.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from threadlake.llm.kdtree import KdTree
from threadlake.llm.neighbours import chi_square_quantile, find_nearest_neighbours

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
DIMS = 40
INVALID_VECTORS = [None, [], [0.0] * DIMS] + [
    [1.0] * (DIMS - 1) + [last] for last in (None, math.nan, math.inf, -math.inf)
]


def make_clustered_rows():
    """Generate loose and tight clusters, plus lower-dimensional and invalid vectors.

    About a third of the vectors are exact duplicates.
    """
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, DIMS))[rng.integers(12, size=300)]
    noise = rng.normal(size=(300, DIMS)) * rng.uniform(0, 0.3, (300, 1))
    vectors = (centres + noise).tolist()
    vectors += (
        [vectors[0]] * 150 + [[1.0, 2.0], [2.0, 4.1], [-1.0, 0.0]] + INVALID_VECTORS * 2
    )
    labels = rng.choice([0, 0, 0, 1, None], len(vectors))
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))


def compute_pairwise_cosines(rows):
    """Map each valid vector's ID to its cosine similarity with all others of the same dimension."""
    vectors_by_dim, cosines = defaultdict(dict), {}
    for vec_id, vector, _ in rows:
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            vectors_by_dim[len(vector)][vec_id] = vector
    for vectors in vectors_by_dim.values():
        matrix = np.array(list(vectors.values()))
        norms = np.linalg.norm(matrix, axis=1)
        for vec_id, vector, norm in zip(vectors, matrix, norms):
            cosines[vec_id] = dict(
                zip(vectors, (matrix * vector).sum(axis=1) / (norms * norm))
            )
            del cosines[vec_id][vec_id]
    return cosines


def reference_duplicate_groups(rows):
    labels = {vec_id: label for vec_id, _, label in rows}
    adjacency = defaultdict(list)
    for src, cosines in compute_pairwise_cosines(rows).items():
        similar_ids = (dst for dst, cosine in cosines.items() if cosine >= 0.98)
        adjacency[src] = [
            dst for dst in similar_ids if labels[dst] == labels[src] is not None
        ]
    component_ids = find_connected_components(
        labels, [(src, dst) for src in adjacency for dst in adjacency[src]]
    )
    return sorted(
        (n, len(adjacency[n]), component_ids[n], component_ids[n] == n) for n in labels
    )


def check_and_compute_recall(result_df, rows, every):
    """Validate the ranking and scores, and return recall against the exact nearest neighbours."""
    neighbours_by_query, hits = defaultdict(list), []
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    for query_id, cosines in compute_pairwise_cosines(rows).items():
        if query_id % every == 0:
            expected = sorted((-cosine, vec_id) for vec_id, cosine in cosines.items())[
                :5
            ]
            actual = neighbours_by_query.pop(query_id, [])
            assert actual == sorted(set(actual)) and len(actual) == len(expected)
            assert all(
                -score == pytest.approx(cosines[n], abs=1e-14) for score, n in actual
            )
            hits += [n in {vec_id for _, vec_id in actual} for _, n in expected]
    assert not neighbours_by_query
    return np.mean(hits)


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-3)
    assert chi_square_quantile(0.99, 10) == pytest.approx(23.2093, abs=1e-3)


def test_kdtree_yields_all_points_nearest_first():
    points = np.random.default_rng(0).normal(size=(1000, 3)).round(1)
    tree = KdTree(points, depth=6)
    seen = []
    lower_bound = 0
    assert all(
        tree.gaps(p)[leaf] == 0 for p, leaf in zip(points, tree.leaves_of(points))
    )
    batches = list(tree.nearest_first(points[0]))
    for indices, distances, upper_bound in batches:
        assert distances == pytest.approx(
            ((points[indices] - points[0]) ** 2).sum(axis=1)
        )
        assert ((lower_bound <= distances + 1e-12) & (distances <= upper_bound)).all()
        seen, lower_bound = [*seen, *indices], upper_bound
    assert sorted(seen) == list(range(1000)) and len(batches[0][0]) <= 16


@pytest.mark.parametrize("radius", [0.0, 0.305, 1000.0])
def test_kdtree_radius_query_returns_exact_boxes(radius):
    points = np.random.default_rng(0).normal(size=(400, 3)).round(1)
    tree = KdTree(points[:200], depth=6)
    depths = np.arange(400) % 8
    rows, boxes = tree.boxes_within(points, radius, depths)
    levels_above = np.maximum(6 - depths, 0)
    assert (boxes[:400] == tree.leaves_of(points) >> levels_above).all()
    for row, point in enumerate(points):
        leaves = np.flatnonzero(tree.gaps(point) <= radius)
        assert sorted(boxes[rows == row]) == sorted(set(leaves >> levels_above[row]))


@pytest.mark.parametrize("radius", [1e-9, 0.305, 1000.0])
def test_kdtree_radius_query_returns_exact_points(radius):
    points = np.random.default_rng(0).normal(size=(400, 3)).round(1)
    tree = KdTree(points[:300], depth=6)
    for point in points:
        squared_distances = ((points[:300] - point) ** 2).sum(axis=1)
        indices, distances = tree.within(point, radius)
        assert sorted(indices) == np.flatnonzero(squared_distances <= radius).tolist()
        assert np.allclose(distances, squared_distances[indices])


def test_finds_neighbours_across_cells_and_shards(spark):
    rows = make_clustered_rows()
    extra_rows = [rows[5], (None, rows[5][1], 0)]
    input_df = create_df(
        create_large_table_session(spark),
        rows + extra_rows,
        SCHEMA,
        "score",
        "cell",
        "point",
    )
    result = find_nearest_neighbours(input_df, input_df, cell_rows=60, sample_rows=100)
    assert check_and_compute_recall(result, rows, every=1) >= 0.97


def test_search_job_has_high_recall(spark, sample_tables):
    rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_tables, "embeddings")
    ]
    assert (
        check_and_compute_recall(
            jobs.embedding_neighbours(spark, sample_tables, 5), rows, every=5
        )
        >= 0.95
    )


def test_tiled_dedup_matches_brute_force(spark):
    rows = make_clustered_rows()
    extra_rows = [rows[5], (None, rows[5][1], 0)]
    input_df = create_df(spark, rows + extra_rows, SCHEMA, "n_links", "tile", "count")
    result = find_near_duplicate_vectors(input_df, tile_rows=40)
    assert sorted(result.collect()) == reference_duplicate_groups(rows)


def test_edges_across_cell_boundaries_are_counted_once(spark):
    rng = np.random.default_rng(1)
    vectors_3d = rng.normal(size=(700, 3))
    vectors_2d = rng.normal(size=(90, 2))
    dense_cluster = 1 + rng.normal(size=(200, 3)) / 1000
    vectors = [*vectors_3d.tolist(), *vectors_2d.tolist(), *dense_cluster.tolist()]
    labels = rng.choice(3, len(vectors), p=[0.85, 0.13, 0.02]).tolist()
    rows = list(zip(range(len(vectors)), vectors, labels))
    input_df = create_df(
        create_large_table_session(spark),
        rows,
        SCHEMA,
        "cell",
        "cells",
        "depth",
        "stop",
    )
    result = find_near_duplicate_vectors(input_df, tile_rows=25, sample_rows=64)
    assert sorted(result.collect()) == reference_duplicate_groups(rows)


def test_batching_bounds_replication_and_preserves_edges(spark, monkeypatch):
    def spy_assignments(*args, original=embedding_dedup._meetings):
        assignments_df, num_batches = original(*args)
        stats.append(
            (
                assignments_df.count(),
                assignments_df.select("node").distinct().count(),
                num_batches,
            )
        )
        return assignments_df, num_batches

    stats, rows = [], make_clustered_rows()
    monkeypatch.setattr(embedding_dedup, "_ROWS_WORTH_A_WAVE", 1)
    monkeypatch.setattr(embedding_dedup, "_meetings", spy_assignments)
    result = find_near_duplicate_vectors(create_df(spark, rows, SCHEMA), tile_rows=10)
    assert sorted(result.collect()) == reference_duplicate_groups(rows)
    [(num_assignments, num_vectors, num_batches)] = stats
    assert num_batches > 1 and num_assignments / num_batches <= 1.5 * num_vectors


def make_high_dim_vectors(dims, count):
    """Generate near-duplicates around a few centres, close to a 12-dimensional subspace."""
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(9, 12))[rng.integers(9, size=count)]
    latent = centres + rng.normal(size=(count, 12)) * 0.15
    return latent @ rng.normal(size=(12, dims)) + rng.normal(size=(count, dims)) * 0.1


def test_principal_axes_explain_most_variance_of_high_dim_vectors():
    vectors = make_high_dim_vectors(3072, 200)
    axes = compute_principal_axes(vectors, 16)
    assert axes.T @ axes == pytest.approx(np.eye(16), abs=1e-12)
    variances = (vectors @ axes).var(axis=0)
    assert (np.diff(variances) <= 0).all() and variances.sum() > 0.99 * vectors.var(
        axis=0
    ).sum()


def test_dedup_is_exact_for_high_dim_vectors_of_mixed_lengths(spark):
    vectors = [
        *make_high_dim_vectors(3072, 120).tolist(),
        *make_high_dim_vectors(300, 150).tolist(),
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    result = find_near_duplicate_vectors(create_df(spark, rows, SCHEMA), tile_rows=50)
    assert sorted(result.collect()) == reference_duplicate_groups(rows)


def test_extreme_magnitudes_do_not_overflow(spark):
    rows = [(1, [1e300, 2e300], 0), (2, [1e-300, 2e-300], 0), (3, [1e300, -1e300], 0)]
    result = find_near_duplicate_vectors(
        create_df(create_large_table_session(spark), rows, SCHEMA)
    )
    assert sorted(result.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_dedup_job_matches_brute_force(spark, sample_tables):
    rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_tables, "embeddings")
    ]
    result = jobs.near_duplicate_embeddings(spark, sample_tables)
    assert sorted(result.collect()) == reference_duplicate_groups(rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
    assert find_near_duplicate_vectors(empty_df).collect() == []
