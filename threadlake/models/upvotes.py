"""Predict an answer's log upvotes from its text, timing, question and author.

Questions and authors are target-encoded with the mean label of their training answers. Their
cardinality is too high for a model object, so the encodings are stored as tables and joined in.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.concurrency import run_concurrently
from threadlake.operators.records import METADATA_COLUMNS, current
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import stage

GROUP_COLUMNS = ("question_id", "author_id")
# Smoothing pseudo-count: shrinks a group's mean as if it had this many extra average answers.
_PRIOR_ANSWERS = 2

_AGE_DAYS_SQL = "CAST(stored_at - published_at AS BIGINT) / 86400"
_ANSWER_FEATURES = (
    "log1p(length(body))",
    "log1p(length(title))",
    f"log1p(greatest({_AGE_DAYS_SQL}, 0))",
    "sin(hour(published_at) * pi() / 12)",
    "cos(hour(published_at) * pi() / 12)",
    "weekday(published_at) >= 5",
    "edited_at > published_at",
    "coalesce(body, '') = ''",
    "published_at IS NULL",
    "author_id = '0'",
)


def extract_answer_features(records: DataFrame) -> DataFrame:
    """Return group keys, ``own`` features and ``actual`` log upvotes for answers with a count."""
    features = ", ".join(
        f"coalesce(CAST({feature} AS DOUBLE), 0)" for feature in _ANSWER_FEATURES
    )
    featurized = records.selectExpr(
        *METADATA_COLUMNS,
        "answer_id",
        "question_id",
        "nullif(author_id, '0') AS author_id",
        f"array({features}) AS own",
        "IF(agree_count >= 0, log1p(agree_count), NULL) AS actual",
    )
    return current(featurized, "answer_id", *GROUP_COLUMNS, "own", "actual").where(
        "actual IS NOT NULL"
    )


@dataclass(frozen=True)
class UpvoteModel:
    """A linear model plus one table of answer counts and summed ``excess`` per group column."""

    regression: LinearRegressionModel
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, training: DataFrame) -> "UpvoteModel":
        """Fit the model on staged ``extract_answer_features`` output, which must not be empty."""
        excess = F.col("actual") - training.agg(F.avg("actual")).first()[0]
        aggs = (F.count("*").alias("answers"), F.sum(excess).alias("excess"))
        effects = {
            group: stage(training.groupBy(group).agg(*aggs)) for group in GROUP_COLUMNS
        }
        # Exclude each answer from its own group means (leave-one-out) to prevent target leakage.
        featurized = _with_features(training.withColumn("own_excess", excess), effects)
        regression = LinearRegression(labelCol="actual", regParam=0.01, solver="normal")
        return cls(
            regression.fit(stage(featurized.select("features", "actual"))), effects
        )

    def predict(self, answers: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``extract_answer_features`` output, ignoring ``actual``."""
        unlabelled = answers.withColumn("own_excess", F.lit(None).cast("double"))
        scored = self.regression.transform(_with_features(unlabelled, self.effects))
        return scored.selectExpr(*answers.columns, "prediction AS predicted")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_tasks = (
            partial(table.write.parquet, f"{path}/{name}")
            for name, table in self.effects.items()
        )
        run_concurrently(
            spark, partial(self.regression.save, f"{path}/regression"), *write_tasks
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UpvoteModel":
        """Load a model written by ``save``."""
        effects = {
            group: spark.read.parquet(f"{path}/{group}") for group in GROUP_COLUMNS
        }
        return cls(LinearRegressionModel.load(f"{path}/regression"), effects)


def _with_features(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    other_count = "answers - IF(own_excess IS NULL, 0, 1)"
    smoothed_mean = (
        f"(excess - coalesce(own_excess, 0)) / ({other_count} + {_PRIOR_ANSWERS})"
    )
    extended_features = F.expr(
        f"features || array(coalesce({smoothed_mean}, 0), coalesce(log1p({other_count}), 0))"
    )
    df = df.withColumn("features", F.col("own"))
    for group, table in effects.items():
        df = skew_join(df, table, [group], "left", salt_by=["answer_id"])
        df = df.withColumn("features", extended_features).drop("answers", "excess")
    return df.withColumn("features", array_to_vector("features"))
