"""Pairwise overlap reports for keywords and collections.

Keywords are compared with a self-join on shared results, and collections with theta sketches. Both
generate pairs in tiles of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import stage, stage_and_count

_NAMES_PER_TILE, _SKETCHES_PER_TILE = 128, 64
# A sketch retains about 2**14 hashes: exact up to that many names, then within about 1%.
_SKETCH_LG_NOM_ENTRIES = 14


def compute_result_overlap(results: DataFrame) -> DataFrame:
    """Compare keywords by their ``(keyword, answer_url)`` results; one row per overlapping pair."""
    distinct_results = stage(
        results.selectExpr("answer_url AS family", "keyword AS name").distinct()
    )
    result_counts = stage(distinct_results.groupBy("name").count())
    with_counts = skew_join(
        distinct_results,
        result_counts,
        ["name"],
        salt_by=["family"],
        key_counts=result_counts,
    )
    return (
        _self_join_by_group(
            with_counts.withColumnRenamed("count", "results"), distinct_results
        )
        .selectExpr(
            "a.name AS keyword_a",
            "b.name AS keyword_b",
            "a.results AS results_a",
            "b.results AS results_b",
        )
        .groupBy("keyword_a", "keyword_b", "results_a", "results_b")
        .agg(F.count("*").alias("shared"))
        .selectExpr("*", "shared / (results_a + results_b - shared) AS jaccard")
    )


def estimate_audience_overlap(comments: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of author names for each pair of collections.

    One pass aggregates each collection into a theta sketch (its smallest hashes, sorted). Sketches
    are then grouped by tile pair and intersected within each group, so an author who appears in
    many collections causes no row explosion.
    """
    sketch = F.theta_sketch_agg(
        F.xxhash64("author_name"), _SKETCH_LG_NOM_ENTRIES
    ).alias("sketch")
    sketches, num_sketches = stage_and_count(comments.groupBy("collection").agg(sketch))
    num_tiles = num_sketches // _SKETCHES_PER_TILE + 1
    tile_pairs = (
        sketches.withColumn("tile", F.expr(f"pmod(hash(collection), {num_tiles})"))
        .selectExpr(
            "struct(*) AS member", f"explode(sequence(0, {num_tiles - 1})) AS other"
        )
        .groupBy(F.sort_array(F.array("member.tile", "other")).alias("tiles"))
        .agg(F.collect_list("member").alias("members"))
    )
    pairs_sql = f"""
        flatten(transform(members, a -> transform(
            filter(members, b -> a.collection < b.collection
                                 AND (a.tile <> b.tile OR tiles[0] = tiles[1])),
            b -> struct(
                a.collection AS collection_a,
                b.collection AS collection_b,
                theta_sketch_estimate(theta_union(a.sketch, b.sketch, {_SKETCH_LG_NOM_ENTRIES})) AS in_either,
                theta_sketch_estimate(theta_intersection(a.sketch, b.sketch)) AS in_both))))"""
    estimates = tile_pairs.selectExpr(f"inline_outer({pairs_sql})").dropna()
    return estimates.withColumn("in_both", F.least("in_both", "in_either"))


def _self_join_by_group(entries: DataFrame, staged_entries: DataFrame) -> DataFrame:
    """Self-join entries on ``family``, computing group sizes from a staged copy of the rows."""
    group_sizes = stage(staged_entries.groupBy("family").count().where("count > 1"))
    members = skew_join(
        entries, group_sizes, ["family"], salt_by=["name"], key_counts=group_sizes
    )
    return _generate_pairs(members.withColumnRenamed("count", "members"))


def _generate_pairs(members: DataFrame) -> DataFrame:
    """Pair the entries of each ``family`` as structs ``a`` and ``b``, with ``a.name < b.name``.

    Large groups are hashed into tiles, and each tile pair is a separate join key, so one key
    produces at most the tile size squared in pairs.
    """
    num_tiles_sql = f"CAST(ceil(members / {_NAMES_PER_TILE}) AS INT)"
    tiled = members.selectExpr(
        "family",
        "struct(*) AS entry",
        f"pmod(hash(name), {num_tiles_sql}) AS own",
        f"explode(sequence(0, {num_tiles_sql} - 1)) AS other",
    )
    left = tiled.selectExpr("family", "entry AS a", "own AS tile_a", "other AS tile_b")
    right = tiled.selectExpr("family", "entry AS b", "other AS tile_a", "own AS tile_b")
    pairs = left.join(right.hint("shuffle_hash"), ["family", "tile_a", "tile_b"])
    return pairs.where("a.name < b.name").select("a", "b")
