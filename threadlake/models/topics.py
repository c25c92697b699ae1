"""Topic classification with naive Bayes on character bigrams, which need no word segmentation.

Uses complement naive Bayes (Rennie et al., 2003) to avoid bias towards the topics with the most
text. The model is a table with one row per co-occurring term and topic. Texts are scored against
one bounded block of topics at a time, so the number of topics is not limited.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.functions.text import character_pairs
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import stage

_SMOOTHING = 0.5


class TopicModel(NamedTuple):
    """Model tables ``weights(term, topic_id, lift)`` and ``topics(topic_id, examples, per_term)``.

    A text's score for a topic is ``per_term`` times its term count, plus the lifts of its terms.
    """

    weights: DataFrame
    topics: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> "TopicModel":
        """Fit the model on the ``terms`` and ``topic_id`` columns."""
        exploded = training.select("topic_id", F.explode("terms").alias("term"))
        counts = stage(
            exploded.groupBy("term", "topic_id").agg(F.count("*").alias("inside"))
        )
        term_totals = stage(counts.groupBy("term").agg(F.sum("inside").alias("count")))
        smoothed_total = (
            term_totals.selectExpr(f"double(sum(count + {_SMOOTHING}))").first()[0]
            or 0.0
        )
        weights = skew_join(
            counts, term_totals, ["term"], salt_by=["topic_id"], key_counts=term_totals
        )
        lift_sql = (
            f"ln(count + {_SMOOTHING}) - ln(count - inside + {_SMOOTHING}) AS lift"
        )
        per_term = F.log(smoothed_total - F.sum(F.size("terms"))).alias("per_term")
        topics = training.groupBy("topic_id").agg(
            F.count("*").alias("examples"), per_term
        )
        return cls(weights.selectExpr("term", "topic_id", lift_sql), topics)

    def save(self, path: str) -> None:
        """Write both tables as Parquet under a new directory."""
        for name, table in self._asdict().items():
            table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load a model written by ``save``."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    def commonest(self) -> DataFrame:
        """Return the topic with the most training examples, or no rows if there were none."""
        return (
            self.topics.orderBy(F.desc("examples"), "topic_id")
            .limit(1)
            .select("topic_id")
        )

    def predict(
        self, texts: DataFrame, key: str, weights_per_block: int = 2**21
    ) -> DataFrame:
        """Add ``predicted_topic``, the highest-scoring topic that shares a term with the text.

        Falls back to the most frequent topic if none does. Topics are processed in blocks of about
        ``weights_per_block`` weights to bound the broadcast size.
        """
        num_blocks = self.weights.count() // weights_per_block + 1
        candidates = []
        for block_id in range(num_blocks):
            tables = (
                t.where(f"pmod(hash(topic_id), {num_blocks}) = {block_id}").toArrow()
                for t in self
            )
            block = texts.sparkSession.sparkContext.broadcast(_TopicBlock(*tables))
            candidates.append(
                stage(texts.select(key, _predict_block_topic(block).alias("best")))
            )
            block.destroy()
        best_topic = F.expr("min(best).topic_id AS predicted_topic")
        predictions = reduce(DataFrame.union, candidates).groupBy(key).agg(best_topic)
        joined = texts.join(predictions, key, "left")
        fallback = self.commonest().scalar()
        return joined.withColumn(
            "predicted_topic", F.coalesce("predicted_topic", fallback)
        )


def with_terms(cards: DataFrame) -> DataFrame:
    """Add the distinct ``terms`` of each card's title and body, treating null text as empty."""
    terms = character_pairs(F.concat_ws(" ", "title", "body"))
    return cards.withColumn("terms", F.array_distinct(terms))


class _TopicBlock:
    """Weights for a block of topics, stored as a sparse (CSR) matrix with one row per term."""

    def __init__(self, weights: pa.Table, topics: pa.Table):
        weights = weights.sort_by("term")
        topics = topics.sort_by("topic_id")
        self.names = topics["topic_id"].to_pylist()
        self.per_term = topics["per_term"].to_numpy()
        self.terms, sizes = pc.value_counts(weights["term"]).flatten()
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.topics = pc.index_in(weights["topic_id"], topics["topic_id"]).to_numpy()
        # Fixed-point values (millionths) sum identically in any order, keeping ties deterministic.
        self.lifts = np.round(weights["lift"].to_numpy() * 1e6)

    def best(self, term_indices: np.ndarray) -> tuple[float, str] | None:
        """Return the negated score and id of a text's best topic, or None if no term is known.

        ``term_indices`` holds the matrix row of each term in the text, with -1 for unknown terms.
        """
        rows = term_indices[term_indices >= 0]
        if not len(rows):
            return None
        sizes = self.starts[rows + 1] - self.starts[rows]
        offsets = np.repeat(
            self.starts[rows + 1] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        candidates = np.flatnonzero(np.bincount(self.topics[offsets]))
        lifts = np.bincount(self.topics[offsets], self.lifts[offsets])[candidates] / 1e6
        costs = -lifts - len(term_indices) * self.per_term[candidates]
        return costs.min(), self.names[candidates[costs.argmin()]]


def _predict_block_topic(block: Broadcast) -> Column:
    @F.arrow_udf("cost DOUBLE, topic_id STRING")
    def predict_topic(terms: pa.Array) -> pa.Array:
        term_indices = (
            pc.index_in(terms.flatten(), block.value.terms).fill_null(-1).to_numpy()
        )
        indices_per_text = np.split(term_indices, np.cumsum(terms.value_lengths())[:-1])
        result_type = pa.struct({"cost": pa.float64(), "topic_id": pa.string()})
        return pa.array(map(block.value.best, indices_per_text), result_type)

    return predict_topic("terms")
