"""Segment authors by activity and engagement using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators.answers import KNOWN_AUTHOR_FILTER
from threadlake.operators.records import current

AUTHOR_METRICS = ("answers", "mean_upvotes", "mean_comments", "mean_length")


def compute_author_metrics(records: DataFrame) -> DataFrame:
    """Aggregate each known author's current answers. Null and negative values count as 0."""
    with_body_length = records.withColumn("body_length", F.length("body"))
    return (
        current(
            with_body_length,
            "answer_id",
            "author_id",
            "agree_count",
            "comment_count",
            "body_length",
        )
        .where(KNOWN_AUTHOR_FILTER)
        .groupBy("author_id")
        .agg(
            F.count("*").alias("answers"),
            F.expr("avg(greatest(agree_count, 0)) AS mean_upvotes"),
            F.expr("avg(greatest(comment_count, 0)) AS mean_comments"),
            F.expr("avg(greatest(body_length, 0)) AS mean_length"),
        )
    )


def assign_segments(
    authors: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` to staged author metrics by clustering their standardized log values."""
    stat_exprs = (
        f"struct(avg(log1p({name})), stddev_pop(log1p({name})))"
        for name in AUTHOR_METRICS
    )
    stats = authors.selectExpr(*stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return authors.withColumn("segment", F.lit(0))
    features_sql = ", ".join(
        f"(log1p({name}) - {mean}D) / {stddev or 1}D"
        for name, (mean, stddev) in zip(AUTHOR_METRICS, stats)
    )
    with_features = authors.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(with_features).transform(with_features).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, converted back to the metrics' original units."""
    centroid_cols = (
        F.expr(f"expm1(avg(log1p({name}))) AS {name}") for name in AUTHOR_METRICS
    )
    return segmented.groupBy("segment").agg(
        F.count("*").alias("authors"), *centroid_cols
    )
