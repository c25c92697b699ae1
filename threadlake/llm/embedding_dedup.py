"""Find near-duplicate embeddings by tiled comparison along principal components.

Each task projects its vectors onto their own leading principal components, whatever their
dimension. After the first few components, the rest of a dot product is bounded by the product of
the two suffix norms, so a pair is pruned as soon as it can no longer reach the threshold.

The leading components are also used for blocking. They partition a large label into k-d tree cells,
and a vector probes only the cells close enough to contain a match. Neither step loses a match. The
remaining comparisons are split into bounded tiles, which emit only counts and a spanning forest.
Tile pairs are processed in batches, so the disk holds only a few copies of the vectors at a time,
however often each one is replicated.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.batches import sizes_to_offsets, to_list_array
from threadlake.llm.kdtree import KdTree
from threadlake.llm.tables import SHUFFLE_CLEANUP_CONF, bottom_k_sample
from threadlake.llm.tiles import replicate_to_tile_pairs, tile_count
from threadlake.llm.vectors import (
    to_scaled_matrix,
    validate_vectors,
    normalise_rows,
    row_norms,
)
from threadlake.operators.graphs import connected_components
from threadlake.operators.skew import skew_join
from threadlake.settings import temporarily
from threadlake.sources.scratch import Workspace, stage

_LEADING_DIMS, _COMPONENTS = 16, 128
# Caps the sample used to fit the cell axes, and therefore the size of their broadcast.
_SAMPLED_NUMBERS = 2**21
_ROWS_AT_ONCE = 256
_VISITS_AT_ONCE = 2**18
_COPIES_PER_WAVE, _ROWS_WORTH_A_WAVE = 1.5, 2**13
_ROUNDING = 1e-9
_GROUP = ["label", "dims"]
_CELL = [*_GROUP, "cell"]
_MEETING = [*_CELL, "low", "high"]
_FOUND = "node BIGINT, n_links BIGINT, leader BIGINT"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = 4096,
    sample_rows: int = 65_536,
) -> DataFrame:
    """Cluster ``embeddings(vec_id, embedding, label)`` by cosine similarity within each label.

    Two vectors match if their similarity is at least ``threshold``. Returns
    ``(vec_id, n_links, component_id, kept)``: the number of direct matches, the smallest id in the
    connected component, and whether that id is the vector's own. ``tile_rows`` bounds the work per
    task, and cell boundaries are fitted to at most ``sample_rows`` vectors. Neither affects the
    result.

    There is one row per non-null id (see ``vectors.validate_vectors``). A vector without a
    direction or a label matches nothing, and vectors of different dimensions never match. Identical
    vectors match each other. Other columns are ignored. Empty input returns no rows.
    """
    spark = embeddings.sparkSession
    with Workspace(spark) as space:
        with temporarily(spark, SHUFFLE_CLEANUP_CONF):
            with Workspace(spark) as partitioning_space:
                vectors = partitioning_space.stage(
                    validate_vectors(embeddings, "label")
                )
                ids = space.stage(vectors.select("vec_id", "fingerprint"))
                distinct_vectors = space.stage(
                    vectors.dropna(subset=["embedding", "label"])
                    .groupBy(*_GROUP, "fingerprint")
                    .agg(F.min("vec_id").alias("node"), F.count("*").alias("count"))
                )
                groups = partitioning_space.stage(
                    distinct_vectors.groupBy(*_GROUP).count()
                )
                groups = groups.withColumn(
                    "depth", F.ceil(F.log2(tile_count("count", tile_rows)))
                )
                placed = space.stage(
                    _partition_vectors(
                        vectors, distinct_vectors, groups, threshold, sample_rows
                    )
                )
            matches = _compare_in_batches(placed, threshold, tile_rows, space)
        components = connected_components(
            matches.selectExpr("node AS source", "leader AS target")
        )
        duplicate_stats = space.stage(
            distinct_vectors.select("fingerprint", "node", "count")
            .join(
                matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(components, "node", "left")
            .where("count > 1 OR n_links > 0")
        )
        ids_with_stats = skew_join(
            ids,
            duplicate_stats,
            ["fingerprint"],
            "left",
            salt_by=["vec_id"],
            key_counts=duplicate_stats,
        )
        return stage(
            ids_with_stats.selectExpr(
                "vec_id",
                "coalesce(count - 1, 0) + coalesce(n_links, 0) AS n_links",
                "coalesce(leader, node, vec_id) AS component_id",
                "vec_id = component_id AS kept",
            )
        )


def compute_principal_axes(matrix: np.ndarray, count: int) -> np.ndarray:
    """Return up to ``count`` principal axes as orthonormal columns, by decreasing variance.

    Subspace iteration (Halko et al., 2011) avoids materialising the full covariance matrix.
    """
    centred = matrix - matrix.mean(axis=0)
    axes = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], min(count, *matrix.shape))
    )
    for _ in range(2):
        axes = np.linalg.qr(centred.T @ (centred @ axes)).Q
    projected = centred @ axes
    return axes @ np.linalg.eigh(projected.T @ projected).eigenvectors[:, ::-1]


def _project_onto_axes(vectors: pa.Array, axes: Mapping[int, np.ndarray]) -> np.ndarray:
    """Project normalised vectors onto the axes for their dimension. Distances never increase."""
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), _LEADING_DIMS))
    for dims in set(lengths.tolist()):
        mask = lengths == dims
        basis = axes[dims] if dims in axes else np.eye(dims, _LEADING_DIMS)
        points[mask, : basis.shape[1]] = (
            normalise_rows(to_scaled_matrix(vectors.filter(mask))) @ basis
        )
    return points


def _partition_vectors(
    vectors: DataFrame,
    distinct_vectors: DataFrame,
    groups: DataFrame,
    threshold: float,
    sample_rows: int,
) -> DataFrame:
    """Return ``distinct_vectors`` with each one's ``embedding`` and assigned ``cells``."""
    members = skew_join(
        distinct_vectors,
        groups.drop("count"),
        _GROUP,
        salt_by=["node"],
        key_counts=groups,
    )
    members = members.join(vectors.selectExpr("vec_id AS node", "embedding"), "node")
    cell_index = vectors.sparkSession.sparkContext.broadcast(
        _fit_cells(members, groups, sample_rows)
    )
    return _assign_cells(members.drop("fingerprint"), cell_index, threshold)


def _fit_cells(
    members: DataFrame, groups: DataFrame, sample_rows: int
) -> tuple[dict, KdTree]:
    """Fit principal axes and one k-d tree shared by all ``groups(dims, count, depth)``.

    Each group uses the tree down to its own depth.
    """
    large_groups = groups.where("depth > 0")
    total_rows, max_depth, max_dims = large_groups.agg(
        F.sum("count"), F.max("depth"), F.max("dims")
    ).first()
    if not total_rows:
        return {}, KdTree(np.empty((0, _LEADING_DIMS)), 0)
    candidates = members.where("depth > 0").selectExpr(
        "xxhash64(fingerprint) AS ticket", "embedding"
    )
    pca_rows = min(sample_rows, _SAMPLED_NUMBERS // max_dims + 1)
    pca_sample = (
        bottom_k_sample(candidates, total_rows, pca_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    lengths = pca_sample.value_lengths().to_numpy()
    axes = {
        dims: compute_principal_axes(
            normalise_rows(to_scaled_matrix(pca_sample.filter(lengths == dims))),
            _LEADING_DIMS,
        )
        for dims in set(lengths.tolist())
    }

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = _project_onto_axes(vectors, axes)
        return to_list_array(points.ravel(), _LEADING_DIMS * np.arange(len(points) + 1))

    points = candidates.select("ticket", project("embedding").alias("point"))
    tree_sample = (
        bottom_k_sample(points, total_rows, sample_rows).toArrow()["point"].to_numpy()
    )
    return axes, KdTree(np.stack(tree_sample), max_depth)


def _assign_cells(
    members: DataFrame, cell_index: Broadcast, threshold: float
) -> DataFrame:
    """Add ``cells``: a vector's home cell, then the higher-numbered cells that could hold a match.

    For a matching pair in different cells, exactly one vector therefore probes the other's cell.
    """
    radius = 2 * (1 - threshold + _ROUNDING)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, tree = cell_index.value
        chunk_size = max(_VISITS_AT_ONCE // len(tree.members), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                points = _project_onto_axes(chunk["embedding"], axes)
                rows, cells = tree.boxes_within(
                    points, radius, chunk["depth"].to_numpy()
                )
                is_home_or_later = cells >= cells[rows]
                rows = rows[is_home_or_later]
                cells = cells[is_home_or_later]
                cell_lists = to_list_array(
                    cells[np.lexsort([cells, rows])],
                    sizes_to_offsets(np.bincount(rows)),
                )
                yield chunk.append_column("cells", cell_lists)

    output_template = members.withColumn("cells", F.lit(None).cast("array<bigint>"))
    return members.mapInArrow(assign_batches, output_template.schema.toNullable())


def _compare_in_batches(
    placed: DataFrame, threshold: float, tile_rows: int, space: Workspace
) -> DataFrame:
    """Compare each tile pair once, writing each batch's results before shuffling the next."""

    def compare_tile_pair(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = (rows["tile"].to_numpy() == tile.as_py() for tile in key[-2:])
        return _compare_tiles(rows, low, high, threshold)

    tile_pairs, num_batches = _meetings(placed, tile_rows, space)
    paths = [space.new_path() for _ in range(num_batches)]
    for batch_id, path in enumerate(paths):
        batch = tile_pairs.where(
            F.pmod(F.xxhash64(*_MEETING), F.lit(num_batches)) == batch_id
        )
        batch.groupBy(*_MEETING).applyInArrow(compare_tile_pair, _FOUND).write.parquet(
            path
        )
    return placed.sparkSession.read.schema(_FOUND).parquet(*paths)


def _meetings(
    placed: DataFrame, tile_rows: int, space: Workspace
) -> tuple[DataFrame, int]:
    """Replicate vectors to tile pairs; return those rows and the number of batches needed.

    A cell's home vectors (``residents``) are paired with each other and with the vectors probing
    it (``visitors``). Probing vectors are never paired with each other.
    """
    assignments = placed.select("*", F.posexplode("cells").alias("stop", "cell")).drop(
        "cells"
    )
    cell_counts = assignments.groupBy(*_CELL).agg(
        F.count("*").alias("count"),
        F.expr("count_if(stop = 0) AS residents"),
        F.expr("count_if(stop > 0) AS visitors"),
    )
    home_tiles, probe_tiles = (
        tile_count(count_col, tile_rows) for count_col in ("residents", "visitors")
    )
    shuffled_rows = F.sum(
        F.col("residents") * (home_tiles + probe_tiles) + F.col("visitors") * home_tiles
    )
    rows_per_batch = F.greatest(
        _COPIES_PER_WAVE * F.sum("residents"), F.lit(_ROWS_WORTH_A_WAVE)
    )
    cell_counts, num_batches = space.stage_measured(
        cell_counts.where("residents > 0"), F.ceil(shuffled_rows / rows_per_batch)
    )
    assignments = skew_join(
        assignments,
        cell_counts.drop("count"),
        _CELL,
        salt_by=["node"],
        key_counts=cell_counts,
    )
    is_home = F.col("stop") == 0
    node_hash = F.xxhash64("node")
    tile = F.when(is_home, F.pmod(node_hash, home_tiles)).otherwise(
        home_tiles + F.pmod(node_hash, probe_tiles)
    )
    num_partner_tiles = F.when(is_home, home_tiles + probe_tiles).otherwise(home_tiles)
    replicated = replicate_to_tile_pairs(
        assignments.withColumn("tile", tile), num_partner_tiles
    )
    return (
        replicated.select(*_MEETING, "tile", "node", "count", "embedding"),
        num_batches or 0,
    )


def _compare_tiles(
    rows: pa.Table, low: np.ndarray, high: np.ndarray, threshold: float
) -> pa.Table:
    """Return each matched vector of a tile pair with its match count and local component root."""
    nodes = rows["node"].to_numpy()
    copy_counts = rows["count"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right in _iter_similar_pairs(
        to_scaled_matrix(rows["embedding"]), low, high, threshold
    ):
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        roots = _union_components(roots, left, right)
    result = pa.table({"node": nodes, "n_links": n_links, "leader": nodes[roots]})
    return result.filter(n_links > 0)


def _iter_similar_pairs(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of matching index pairs between two tiles, which may be the same tile."""
    norms = row_norms(vectors)
    unit_vectors = normalise_rows(vectors)
    projected = unit_vectors @ compute_principal_axes(unit_vectors, _COMPONENTS)
    boundaries = sorted(
        {0, *(min(_LEADING_DIMS << shift, projected.shape[1]) for shift in range(4))}
    )
    # A suffix norm covers the later components plus the projection residual. It is rounded up.
    suffix_norms = np.sqrt(
        np.maximum(1 - np.cumsum(projected**2, axis=1), 0) + _ROUNDING
    )
    # Append the suffix norm so that one dot product covers a segment plus the bound on the rest.
    segments = [
        np.c_[projected[:, begin:end], suffix_norms[:, end - 1]]
        for begin, end in pairwise(boundaries)
    ]
    low_indices = np.flatnonzero(low)
    high_indices = np.flatnonzero(high)
    for start in range(0, len(low_indices), _ROWS_AT_ONCE):
        left = low_indices[start : start + _ROWS_AT_ONCE]
        right = high_indices[~low[high_indices] | (high_indices > left[0])]
        is_candidate = ~low[right] | (right > left[:, None])
        remaining = threshold - _ROUNDING
        for segment in segments:
            is_candidate &= segment[left] @ segment[right].T >= remaining
            active_rows = is_candidate.any(axis=1)
            active_columns = is_candidate.any(axis=0)
            left = left[active_rows]
            right = right[active_columns]
            active = np.ix_(active_rows, active_columns)
            remaining = np.broadcast_to(remaining, is_candidate.shape)[active]
            is_candidate = is_candidate[active]
            remaining = remaining - segment[left, :-1] @ segment[right, :-1].T
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        match_rows, match_columns = np.nonzero(is_candidate & (cosines >= threshold))
        yield left[match_rows], right[match_columns]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair (union-find) and return every node's updated root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
