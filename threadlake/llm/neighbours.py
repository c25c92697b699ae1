"""Approximate nearest neighbour search using stable projections and a kd-tree (Sun et al., 2014).

Normalised vectors are projected onto a few Gaussian axes. The ratio of a pair's projected squared
distance to its true squared distance follows a chi-square distribution. A query therefore scores
candidates in order of projected distance, and stops once any point closer than its k-th best would
have been seen with high probability.

The top levels of the kd-tree partition the points into cells, and each task builds a subtree within
one cell. A query searches its own cell first, then only the cells within its stopping radius.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadlake.llm.batches import to_list_array
from threadlake.llm.kdtree import KdTree
from threadlake.llm.tables import SHUFFLE_CLEANUP_CONF, bottom_k_sample
from threadlake.llm.tiles import tile_count
from threadlake.llm.vectors import (
    to_scaled_matrix,
    validate_vectors,
    normalise_rows,
    row_norms,
)
from threadlake.operators.records import top_n_per_group
from threadlake.operators.skew import skew_join
from threadlake.settings import temporarily
from threadlake.sources.scratch import Workspace, stage

_LEAF_POINTS = 64
_INITIAL_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12
_CELL_KEY = ["dims", "cell"]
_SHARD_KEY = [*_CELL_KEY, "shard"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 0.99,
    ratio: float = 1.08,
    projections: int = 24,
    cell_rows: int = 8192,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Search ``embeddings(vec_id, embedding)`` for each of ``queries(vec_id, embedding)``.

    Returns ``(query_id, rank, vec_id, score)`` for the top ``k`` matches found by cosine similarity,
    or all matches if there are fewer. Scores are exact and ties are broken by the smaller id. A
    query never matches its own id. A point that is ``ratio`` times closer than the k-th result is
    found with probability at least ``confidence``. All rows are searched; only the top levels of
    the tree are fitted on a sample, of at most ``sample_rows`` rows. Each task handles about
    ``cell_rows`` points and as many queries, and larger cells are split into shards.

    Rows with a null id or a vector that cannot be normalised are dropped, and ids are deduplicated
    (see ``vectors.validate_vectors``). Only vectors of the same dimension are compared. Other
    columns are ignored. Empty input returns no rows.
    """
    if k < 1 or not 0 < confidence < 1 or ratio < 1:
        raise ValueError("expected k >= 1, 0 < confidence < 1 and ratio >= 1")
    radius_scale = chi_square_quantile(confidence, projections) / ratio**2
    config = _SearchConfig(k, radius_scale, projections, cell_rows, seed)
    # Among duplicates of a vector, only the k + 1 smallest ids can appear in any result.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("vec_id")
    )
    candidates = (
        validate_vectors(embeddings)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
    )
    spark = embeddings.sparkSession
    with Workspace(spark) as workspace, temporarily(spark, SHUFFLE_CLEANUP_CONF):
        points, num_points = workspace.stage_measured(
            config.project(candidates), F.count("*")
        )
        hashed_points = points.select(F.xxhash64("vec_id").alias("ticket"), "point")
        sample = bottom_k_sample(hashed_points, num_points, sample_rows).toArrow()
        depth = (max(num_points - 1, 0) // cell_rows).bit_length()
        cell_tree = KdTree(config.points_of(sample["point"]), depth)

        @F.arrow_udf("bigint")
        def assign_cell(points: pa.Array) -> pa.Array:
            return pa.array(cell_tree.leaves_of(config.points_of(points)))

        @F.arrow_udf("array<bigint>")
        def find_cells_in_radius(points: pa.Array, min_scores: pa.Array) -> pa.Array:
            points_with_radii = zip(
                config.points_of(points), config.radius(min_scores.to_numpy())
            )
            cells = [
                np.flatnonzero(cell_tree.gaps(point) <= radius)
                for point, radius in points_with_radii
            ]
            return pa.array(cells, pa.list_(pa.int64()))

        points = points.withColumn("cell", assign_cell("point"))
        cell_counts = workspace.stage(points.groupBy(*_CELL_KEY).count())
        shard_counts = cell_counts.select(
            *_CELL_KEY, tile_count("count", cell_rows).alias("shards")
        )
        assigned_shard = F.pmod(F.xxhash64("vec_id"), "shards")
        index = skew_join(
            points, shard_counts, _CELL_KEY, salt_by=["vec_id"], key_counts=cell_counts
        )
        index = index.withColumn("shard", assigned_shard)

        query_points = config.project(validate_vectors(queries))
        query_points = workspace.stage(
            query_points.withColumn("cell", assign_cell("point"))
        )
        initial_probes = skew_join(
            query_points, shard_counts, _CELL_KEY, salt_by=["vec_id"]
        )
        initial_probes = initial_probes.withColumns(
            {"shard": assigned_shard, "floor": F.lit(-math.inf)}
        )
        initial_matches = workspace.stage(
            _search_shards(config, index, initial_probes, workspace)
        )

        kth_best = F.when(F.count("*") == k, F.min("score")).alias("floor")
        min_scores = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
            kth_best
        )
        extra_probes = (
            query_points.withColumnRenamed("cell", "home")
            .join(min_scores, "vec_id", "left")
            .fillna(-math.inf, ["floor"])
            .withColumn("cell", F.explode(find_cells_in_radius("point", "floor")))
        )
        extra_probes = (
            skew_join(
                extra_probes,
                shard_counts,
                _CELL_KEY,
                salt_by=["vec_id"],
                key_counts=cell_counts,
            )
            .withColumn("shard", F.expr("explode(sequence(0L, shards - 1))"))
            .where(
                (F.col("cell") != F.col("home")) | (F.col("shard") != assigned_shard)
            )
        )
        matches = initial_matches.union(
            _search_shards(config, index, extra_probes, workspace)
        )
        top_k = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
        return stage(top_k.selectExpr("query_id", "place AS rank", "vec_id", "score"))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse CDF of the chi-square distribution with ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        orders = (dof / 2 + i for i in range(int(value) + 100))
        log_terms = (
            order * math.log(value / 2) - math.lgamma(order + 1) for order in orders
        )
        return sum(math.exp(log_term - value / 2) for log_term in log_terms)

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _SearchConfig:
    """Search parameters. ``stretch`` is the chi-square bound used in the early termination test."""

    k: int
    stretch: float
    projections: int
    task_rows: int
    seed: int

    def radius(self, cosine: float | np.ndarray) -> float | np.ndarray:
        """Return the squared projected distance beyond which a higher similarity is unlikely."""
        return self.stretch * (2 - 2 * cosine + _ROUNDING_TOLERANCE)

    def points_of(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a column of projected points to a matrix with one row per point."""
        return np.asarray(pc.list_flatten(column)).reshape(-1, self.projections)

    def project(self, vectors: DataFrame) -> DataFrame:
        """Drop null embeddings and add ``point``, the random projection of the normalised vector."""

        @F.arrow_udf("array<double>")
        def project_batch(vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().fill_null(0).to_numpy()
            points = np.zeros((len(vectors), self.projections))
            for dims in set(lengths.tolist()) - {0}:
                axes = np.random.default_rng(self.seed).standard_normal(
                    (dims, self.projections)
                )
                mask = lengths == dims
                points[mask] = (
                    normalise_rows(to_scaled_matrix(vectors.filter(mask))) @ axes
                )
            return to_list_array(
                points.ravel(), self.projections * np.arange(len(points) + 1)
            )

        valid_vectors = vectors.dropna(subset=["embedding"])
        return valid_vectors.select(
            "vec_id", "dims", "embedding", project_batch("embedding").alias("point")
        )

    def answer(self, shard: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top k matches in a shard; ``floor`` is its k-th best score so far."""
        if not len(shard) or not len(queries):
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = to_scaled_matrix(shard["embedding"])
        norms = row_norms(vectors)
        unit_vectors = normalise_rows(vectors).astype(np.float32)
        tolerance = (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        tree = KdTree(
            self.points_of(shard["point"]), (len(shard) // _LEAF_POINTS).bit_length()
        )
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = to_scaled_matrix(queries["embedding"])
        query_args = (
            query_vectors,
            self.points_of(queries["point"]),
            queries["floor"].to_numpy(),
        )

        def find_top_k(
            query_id: int, vector: np.ndarray, point: np.ndarray, min_score: float
        ) -> tuple:
            top_rows = np.empty(0, np.int64)
            scores = np.empty(0)
            norm = row_norms(vector[None])
            unit_query = (vector / norm).astype(np.float32)
            # With a known score threshold, one radius query covers all the relevant leaves.
            if min_score > -math.inf:
                shells = [(*tree.within(point, self.radius(min_score)), math.inf)]
            else:
                shells = tree.nearest_first(point)
            for candidates, distances, next_distance in _batch_shells(shells):
                candidates = candidates[distances <= self.radius(min_score)]
                # Prune with a fast float32 product. Rescore by summing so identical vectors tie.
                candidates = candidates[
                    unit_vectors.take(candidates, axis=0) @ unit_query
                    >= min_score - tolerance
                ]
                if len(candidates := candidates[ids[candidates] != query_id]):
                    cosines = (vectors[candidates] * vector).sum(axis=1) / (
                        norms[candidates] * norm
                    )
                    top_rows = np.concatenate(
                        [top_rows, candidates[cosines >= min_score]]
                    )
                    scores = np.concatenate([scores, cosines[cosines >= min_score]])
                    order = np.lexsort([top_rows, -scores])[: self.k]
                    top_rows, scores = top_rows[order], scores[order]
                if len(top_rows) == self.k:
                    min_score = scores[-1]
                if next_distance > self.radius(min_score):
                    break
            return np.full(len(top_rows), query_id), ids[top_rows], scores

        columns = map(np.concatenate, zip(*map(find_top_k, query_ids, *query_args)))
        return pa.table(list(columns), schema=_RESULT_SCHEMA)


def _search_shards(
    config: _SearchConfig, index: DataFrame, probes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Search each shard for the queries routed to it, in query blocks of bounded size."""
    columns = [*_SHARD_KEY, "vec_id", "embedding", "point"]
    probes = workspace.stage(probes.select(*columns, "floor"))
    probe_counts = workspace.stage(probes.groupBy(*_SHARD_KEY).count())
    block_counts = probe_counts.select(
        *_SHARD_KEY, tile_count("count", config.task_rows).alias("blocks")
    )
    query_rows = skew_join(
        probes, block_counts, _SHARD_KEY, salt_by=["vec_id"], key_counts=probe_counts
    )
    query_rows = query_rows.withColumn("block", F.pmod(F.hash("vec_id"), "blocks"))
    index_rows = index.select(*columns).join(block_counts, _SHARD_KEY)
    index_rows = index_rows.withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )

    def search_block(rows: pa.Table) -> pa.Table:
        return config.answer(rows.filter(rows["floor"].is_null()), rows.drop_null())

    grouped = query_rows.unionByName(index_rows, allowMissingColumns=True).groupBy(
        *_SHARD_KEY, "block"
    )
    return grouped.applyInArrow(search_block, from_arrow_schema(_RESULT_SCHEMA))


def _batch_shells(
    shells: Iterable[tuple],
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Split distance shells into nearest-first batches so the search can terminate earlier."""
    batch_size = _INITIAL_BATCH_SIZE
    for candidates, distances, next_distance in shells:
        order = np.argsort(distances)
        while len(order) > batch_size:
            batch = order[:batch_size]
            order = order[batch_size:]
            batch_size = 2 * batch_size
            yield candidates[batch], distances[batch], distances[order[0]]
        yield candidates[order], distances[order], next_distance
