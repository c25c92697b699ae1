"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated before banding.
2. Each connected component of documents that share LSH buckets forms a candidate *family*. Near
   duplicates collide in many bands, but each document belongs to one family, so its text is
   shuffled and processed only once.
3. ``families`` runs an exact similarity search within each family and verifies the matching pairs
   against the full shingle sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.llm import shingles
from threadlake.llm.batches import to_list_array, map_chunks
from threadlake.llm.families import FamilySearch
from threadlake.llm.tables import text_or_empty
from threadlake.operators.graphs import connected_components
from threadlake.operators.pruning import prefilter_by_bitmap
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import Workspace, stage

# When sizing tiles, a document counts as one row per this many shingles, rounded up.
_SHINGLES_PER_ROW = 512


def find_near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    miss_rate: float = 1e-8,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``documents(doc_id, text)``; return ``(doc_id, n_shingles, component_id, kept)``.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the smallest id in the connected component of matches, and that document is
    marked ``kept``. ``miss_rate`` is the LSH false negative probability for a pair at the threshold;
    it is much lower for more similar pairs. ``tile_rows`` limits the work per task and does not
    affect the result.

    Returns one row per input row. Text that is null or has no words matches nothing, and text is
    never truncated. Rows with the same id are treated as one document with the matches of all their
    texts. A row with a null id matches nothing, has a null ``component_id`` and is kept. Other
    columns are ignored. Empty input returns no rows.
    """
    if not 30 <= percent <= 100:
        raise ValueError(f"percent must be from 30 to 100, got {percent}")
    texts = documents.select("doc_id", text_or_empty())
    num_bands = shingles.compute_num_bands(percent, miss_rate)
    with Workspace(documents.sparkSession) as workspace:
        signatures = workspace.stage(
            _compute_signatures(texts, shingle_words, num_bands, seed)
        )
        valid_signatures = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = workspace.stage(
            valid_signatures.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"),
                F.first("buckets").alias("buckets"),
                F.first("n_shingles").alias("n_shingles"),
                F.count("*").alias("copies"),
            )
        )
        duplicate_groups = distinct_sets.where("copies > 1").selectExpr(
            "fingerprint", "doc_id AS target"
        )
        exact_edges = valid_signatures.selectExpr("fingerprint", "doc_id AS source")
        exact_edges = skew_join(
            exact_edges, duplicate_groups, ["fingerprint"], salt_by=["source"]
        ).drop("fingerprint")

        candidates = _find_candidate_families(distinct_sets, workspace).join(
            distinct_sets.select("doc_id", "n_shingles"), "doc_id"
        )
        tiles = _build_tiles(texts, workspace.stage(candidates), tile_rows, workspace)
        tiles, max_tiles = workspace.stage_measured(tiles, F.max("tiles"))
        search = FamilySearch(workspace, percent, shingle_words, tile_rows)
        edges = search.in_small_families(tiles.where("tiles = 1"))
        if max_tiles and max_tiles > 1:
            edges = edges.union(search.in_large_families(tiles.where("tiles > 1")))

        component_id = F.coalesce("leader", "doc_id")
        components = connected_components(edges.unionByName(exact_edges)).toDF(
            "doc_id", "leader"
        )
        return stage(
            skew_join(
                signatures, components, ["doc_id"], "left", salt_by=["fingerprint"]
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster from ``find_near_duplicates``, preserving all columns.

    If several rows share a kept id, the one whose text sorts last is retained. Rows with a null id
    are always retained.
    """
    clusters = find_near_duplicates(documents, **options).where("doc_id IS NOT NULL")
    flagged_ids = (
        clusters.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    flagged_ids = stage(flagged_ids)
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    options = {
        "salt_by": ["row.text"],
        "key_counts": clusters.groupBy("doc_id").count(),
    }
    unflagged_rows = skew_join(
        rows, flagged_ids.select("doc_id"), ["doc_id"], "anti", **options
    ).select("row.*")
    repeated_ids = flagged_ids.where("kept")
    if repeated_ids.isEmpty():
        return unflagged_rows
    # Only rows with a repeated id need to be shuffled for ranking.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    ranked = prefilter_by_bitmap(rows, repeated_ids, "doc_id").withColumn(
        "place", row_number
    )
    return unflagged_rows.union(
        ranked.where("place = 1").join(repeated_ids, "doc_id", "semi").select("row.*")
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, num_bands: int, seed: int
) -> DataFrame:
    """Compute the size, 128-bit fingerprint and LSH buckets of each document's shingle set."""
    permutations = texts.sparkSession.sparkContext.broadcast(
        shingles.generate_permutations(seed)
    )

    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = list(shingles.hash_shingles(batch["text"], shingle_words))
        buckets = shingles.CirculantMinHash(permutations.value, num_bands).buckets(
            shingle_sets
        )
        return [
            batch["doc_id"],
            [len(shingle_set) for shingle_set in shingle_sets],
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            to_list_array(
                buckets.ravel(), num_bands * np.arange(len(shingle_sets) + 1)
            ),
        ]

    schema = (
        "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>"
    )
    return map_chunks(texts, hash_batch, schema)


def _find_candidate_families(
    distinct_sets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``(doc_id, family)`` for documents that share an LSH bucket with another document."""
    bucket_entries = distinct_sets.selectExpr(
        "explode(buckets) AS bucket", "doc_id AS source"
    )
    id_bounds = F.min("source").alias("target"), F.max("source").alias("last")
    # Near duplicates collide in many bands, so deduplicate buckets that have the same members.
    shared_buckets = workspace.stage(
        bucket_entries.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            *id_bounds,
            F.bit_xor(F.xxhash64("source")).alias("company"),
        )
        .where("count > 1")
        .groupBy("count", "target", "last", "company")
        .agg(F.min("bucket").alias("bucket"))
    )
    edges = skew_join(
        bucket_entries,
        shared_buckets,
        ["bucket"],
        salt_by=["source"],
        key_counts=shared_buckets,
    )
    components = connected_components(edges.select("source", "target").distinct())
    roots = components.select("leader").distinct().select("leader", "leader")
    return components.union(roots).toDF("doc_id", "family")


def _build_tiles(
    texts: DataFrame, candidates: DataFrame, tile_rows: int, workspace: Workspace
) -> DataFrame:
    """Hash-partition each family's texts into ``tiles`` groups; return one row per ``tile``."""
    weighted_row_count = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW))
    family_sizes = workspace.stage(
        candidates.groupBy("family").agg(
            F.count("*").alias("count"),
            F.ceil(weighted_row_count / tile_rows).alias("tiles"),
        )
    )
    sized_candidates = skew_join(
        candidates,
        family_sizes,
        ["family"],
        salt_by=["doc_id"],
        key_counts=family_sizes,
    )
    assignments = sized_candidates.select("doc_id", "family", "tiles").distinct()
    return (
        prefilter_by_bitmap(texts, candidates, "doc_id")
        .join(assignments, "doc_id")
        .groupBy("family", "tiles", F.expr("pmod(xxhash64(doc_id), tiles)"))
        .agg(F.expr("sort_array(collect_set(struct(doc_id, text))) AS members"))
        .selectExpr(
            "family",
            "tiles",
            "monotonically_increasing_id() AS tile",
            "CAST(members AS ARRAY<STRUCT<doc_id: BIGINT, text: BINARY>>)",
        )
    )
