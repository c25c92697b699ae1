"""Topic modelling with latent Dirichlet allocation, fitted by batch EM. Topics are called themes.

Every pass scans the full corpus. Feature hashing bounds the model size for any corpus without
dropping terms; common terms are down-weighted by inverse document frequency (IDF) instead.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators.records import top_n_per_group

# Theme inference needs far more CPU per byte than Spark assumes when it sizes partitions.
MIN_BYTES_PER_TASK = 100_000

# The model is a broadcast feature-by-theme matrix; these limits cap it at 256 MB.
FEATURES, MAX_THEMES = 2**18, 256
_NUM_TOP_TERMS = 10
_PASSES, _STEPS_PER_TEXT = 12, 5
_MIX_PRIOR, _TERM_PRIOR = 0.1, 0.01
_SEED_CANDIDATES_PER_THEME = 30
_TERMS_PER_CHUNK = 2**15


class ThemeModel(NamedTuple):
    """The observed hashed features, their IDF weights and their expected counts (masses) by theme."""

    features: np.ndarray
    weights: np.ndarray
    masses: np.ndarray

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, weight, masses)``, with one mass per theme."""
        masses = pa.FixedSizeListArray.from_arrays(
            self.masses.ravel(), self.masses.shape[1]
        )
        columns = self.features, self.weights, masses.cast(pa.list_(pa.float32()))
        return spark.createDataFrame(
            pa.table(list(columns), ["feature", "weight", "masses"])
        )


def hash_terms(terms: Column) -> Column:
    """Hash an array of terms to its distinct feature indices."""
    return F.array_distinct(F.transform(terms, _feature_index))


def fit_themes(texts: DataFrame, count: int) -> ThemeModel | None:
    """Fit ``count`` themes on ``features``, which should be cached; None if there are no features."""
    if not 1 <= count <= MAX_THEMES:
        raise ValueError(f"the number of themes must be from 1 to {MAX_THEMES}")
    texts = texts.where("size(features) > 0").select("features")
    feature_counts = (
        texts.select(F.explode("features").alias("feature")).groupBy("feature").count()
    )
    features, doc_freqs = (
        column.to_numpy() for column in feature_counts.toArrow().sort_by("feature")
    )
    if not len(features):
        return None
    weights = np.log1p(texts.count() / doc_freqs).astype(np.float32)
    masses = np.outer(weights * doc_freqs, np.ones(count)).astype(np.float32)
    for theme, seed_features in enumerate(_select_seed_texts(texts, count)):
        masses[np.searchsorted(features, seed_features), theme] *= 2
    model = ThemeModel(features, weights, masses)
    for _ in range(_PASSES):
        model = model._replace(masses=_compute_sufficient_stats(texts, model))
    return model


def get_top_terms(model: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each ``theme``'s top features, each labelled with its most frequent ``term``."""
    masses = model.select("feature", F.posexplode("masses").alias("theme", "mass"))
    totals = masses.groupBy("theme").agg(F.sum("mass").alias("total"))
    top_features = top_n_per_group(
        masses, ["theme"], [F.desc("mass"), "feature"], _NUM_TOP_TERMS
    )
    return (
        terms.withColumn("feature", _feature_index(F.col("term")))
        .join(F.broadcast(top_features.join(totals, "theme")), "feature")
        .groupBy(
            "theme", "place", F.try_divide("mass", "total").alias("weight"), "term"
        )
        .count()
        .groupBy("theme", "place", "weight")
        .agg(F.expr("max_by(term, struct(count, term)) AS term"))
        .groupBy("theme")
        .agg(F.expr("sort_array(collect_list(struct(place, term, weight))) AS listed"))
        .selectExpr(
            "theme", "listed.term AS theme_terms", "listed.weight AS term_weights"
        )
    )


def assign_themes(texts: DataFrame, model: ThemeModel) -> DataFrame:
    """Add each text's theme distribution ``mix`` and dominant ``theme``; null if no term is known."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        _to_inference_arrays(model)
    )

    @F.arrow_udf("array<double>")
    def infer_mixture(features: pa.Array) -> pa.Array:
        mixtures = [None] * len(features)
        for rows, chunk_mixtures, _, _ in _infer_theme_mixtures(
            features, *model_broadcast.value
        ):
            for row, mixture in zip(rows, chunk_mixtures.astype(np.float64)):
                mixtures[row] = mixture / mixture.sum()
        return pa.array(mixtures, pa.list_(pa.float64()))

    dominant_theme = F.expr("CAST(array_position(mix, array_max(mix)) - 1 AS INT)")
    return texts.withColumn("mix", infer_mixture("features")).withColumn(
        "theme", dominant_theme
    )


def _feature_index(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(FEATURES))


def _select_seed_texts(texts: DataFrame, count: int) -> list[list[int]]:
    """Greedily select a seed text per theme, minimising feature overlap with the earlier seeds."""
    sample = texts.orderBy(F.xxhash64("features")).take(
        2 * _SEED_CANDIDATES_PER_THEME * count
    )
    candidates = sorted((set(row.features) for row in sample), key=len)[
        len(sample) // 2 :
    ]
    seeds = [candidates[0]]
    while len(seeds) < count:
        seeds.append(
            min(
                candidates,
                key=lambda text: max(len(text & seed) / len(text) for seed in seeds),
            )
        )
    return list(map(list, seeds))


def _to_inference_arrays(
    model: ThemeModel,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's model row (-1 if absent), the weights, and term probabilities by theme."""
    feature_to_row = np.full(FEATURES, -1, np.int32)
    feature_to_row[model.features] = np.arange(len(model.features))
    smoothed = model.masses + _TERM_PRIOR
    return (
        feature_to_row,
        model.weights,
        (smoothed / smoothed.sum(0, np.float64)).astype(np.float32),
    )


def _infer_theme_mixtures(
    texts: pa.Array,
    feature_to_row: np.ndarray,
    weights: np.ndarray,
    term_probs: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indices, their theme mixtures, terms and term masses by theme, chunk by chunk."""
    all_terms = feature_to_row[texts.flatten()]
    all_text_indices = texts.value_parent_indices().to_numpy()
    all_terms, all_text_indices = (
        all_terms[all_terms >= 0],
        all_text_indices[all_terms >= 0],
    )
    chunk_starts = np.unique(
        np.searchsorted(all_text_indices, all_text_indices[::_TERMS_PER_CHUNK])
    )
    for start, end in pairwise([*chunk_starts, len(all_terms)]):
        terms = all_terms[start:end]
        text_indices = all_text_indices[start:end]
        rows, offsets, term_counts = np.unique(
            text_indices, return_index=True, return_counts=True
        )
        likelihoods = term_probs[terms]
        mixtures = np.ones((len(rows), 1), np.float32)
        for _ in range(_STEPS_PER_TEXT):
            masses = likelihoods * mixtures.repeat(term_counts, axis=0)
            masses *= (weights[terms] / np.einsum("ij->i", masses))[:, None]
            mixtures = np.add.reduceat(masses, offsets) + _MIX_PRIOR
        yield rows, mixtures, terms, masses


def _compute_sufficient_stats(texts: DataFrame, model: ThemeModel) -> np.ndarray:
    """Run one E-step: sum term masses within each partition, then merge the partial sums by theme."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        _to_inference_arrays(model)
    )
    shape = model.masses.shape

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape[::-1], np.float32)
        for batch in batches:
            for _, _, terms, masses in _infer_theme_mixtures(
                batch["features"], *model_broadcast.value
            ):
                for total, theme_masses in zip(totals, masses.T):
                    total += np.bincount(terms, theme_masses, len(total))
        yield pa.record_batch(
            {"theme": range(len(totals)), "masses": list(map(bytes, totals))}
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for theme, masses in zip(*batch.to_pydict().values()):
                totals[theme] = totals.get(theme, 0) + np.frombuffer(masses, np.float32)
        for theme, masses in totals.items():
            yield pa.record_batch({"theme": [theme], "masses": [bytes(masses)]})

    schema = "theme BIGINT, masses BINARY"
    sums = (
        texts.mapInArrow(aggregate_partition, schema)
        .repartition("theme")
        .mapInArrow(merge_partials, schema)
        .collect()
    )
    model_broadcast.destroy()
    return np.column_stack(
        [np.frombuffer(masses, np.float32) for _, masses in sorted(sums)]
    )
