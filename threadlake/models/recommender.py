"""Recommend the questions that an author is likely to answer next.

The model is implicit-feedback ALS (Hu et al., 2008) over all training pairs. It is used only if it
significantly outperforms a popularity baseline on a validation split of those pairs; if authors
show no learnable preferences, the recommendations are exactly the most popular questions.
"""

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.models.retrieval import recommend_top_k
from threadlake.operators.answers import KNOWN_AUTHOR_FILTER
from threadlake.operators.records import top_n_per_group
from threadlake.operators.sequences import with_window_measures, sum_before
from threadlake.operators.skew import skew_join
from threadlake.sources.scratch import stage

PAIR_KEY = ["author_id", "question_id"]
# Standard deviations by which the model must beat the popularity baseline (sign test over authors).
_SIGNIFICANCE_THRESHOLD = 3
_TIER_GROWTH = 64
_PAIRS_PER_BLOCK = 2_000_000


def build_interactions(records: DataFrame) -> DataFrame:
    """Return distinct author-question pairs with the author's ``user`` index and question ``count``.

    ``step`` is the 0-based position among an author's pairs, ordered by their highest ``record_id``.
    """
    valid_records = records.where(f"{KNOWN_AUTHOR_FILTER} AND question_id IS NOT NULL")
    pairs = stage(
        valid_records.groupBy(*PAIR_KEY).agg(F.max("record_id").alias("record_id"))
    )
    authors = _add_row_index(pairs.groupBy("author_id").count(), ["author_id"], "user")
    ordered = with_window_measures(
        pairs, ["author_id"], ["record_id"], step=sum_before("1")
    )
    return stage(
        skew_join(ordered, authors, ["author_id"], salt_by=["step"], key_counts=authors)
    )


def hold_out_last(pairs: DataFrame, min_questions: int) -> tuple[DataFrame, DataFrame]:
    """Hold out the last pair of each ``active`` author (one with at least ``min_questions``)."""
    pairs = pairs.withColumn("active", F.col("count") >= min_questions)
    is_last = F.expr("active AND step = count - 1")
    training = pairs.where(~is_last).withColumn("count", F.expr("count - int(active)"))
    return training, pairs.where(is_last).select(*PAIR_KEY)


class InteractionHistory:
    """Author-question pairs split into ``training`` and ``held_out`` by ``hold_out_last``.

    ``questions`` assigns each training question a 0-based ``item`` index by descending author count.
    The model identifies questions and authors by their integer indices.
    """

    def __init__(self, training: DataFrame, held_out: DataFrame):
        self.training, self.held_out = training, held_out
        self.authors = self.training.where("step = 0").drop(
            "question_id", "record_id", "step"
        )
        counts = (
            self.training.groupBy("question_id")
            .count()
            .selectExpr("*", "-count AS fewer")
        )
        self.questions = _add_row_index(counts, ["fewer", "question_id"], "item").drop(
            "fewer"
        )
        item_index = self.questions.select("question_id", "item")
        self.numbered = skew_join(
            self.training,
            item_index,
            ["question_id"],
            salt_by=["user"],
            key_counts=self.questions,
        ).select("user", "item")

    def fit(self) -> ALSModel:
        """Fit ALS latent factors for every author and question on all training pairs."""
        num_blocks = 1 + self.training.count() // _PAIRS_PER_BLOCK
        als = ALS(
            rank=16, maxIter=5, regParam=1.0, alpha=5.0, implicitPrefs=True, seed=0
        )
        return als.setNumBlocks(num_blocks).fit(
            self.numbered.selectExpr("*", "1F AS rating")
        )

    def suggest(self, model: ALSModel | None, k: int) -> DataFrame:
        """Return each active author's top ``k`` unseen questions, by popularity if model is None."""
        seen = self.training.where("active")
        if model is None:
            # For an author with n questions, the top k unseen are among the n + k most popular.
            # Generating those across the author's n rows avoids a huge array for prolific authors.
            ranks_sql = f"sequence(IF(step = 0, 0, step + {k}), step + {k})"
            candidates = seen.selectExpr("author_id", f"explode({ranks_sql}) AS item")
            candidates = candidates.selectExpr(
                "author_id", "int(item) AS item", "-item AS rating"
            )
        else:
            candidates = self._best_rated(model, k)
        with_question_ids = skew_join(
            candidates, self.questions, ["item"], salt_by=["author_id"]
        )
        order_by = [F.desc("rating"), "item"]
        unseen = (
            with_question_ids
            if model
            else with_question_ids.join(seen, PAIR_KEY, "anti")
        )
        top_k = top_n_per_group(unseen, ["author_id"], order_by, k)
        return top_k.select("author_id", "place", "question_id")

    def hits(self, **rankings: DataFrame) -> DataFrame:
        """Return the held-out pairs with a boolean column per ranking, true if it has the pair."""
        pairs = self.held_out
        for name, ranking in rankings.items():
            pairs = pairs.join(
                ranking.select(*PAIR_KEY, F.lit(True).alias(name)), PAIR_KEY, "left"
            )
        return pairs.fillna(False)

    def _best_rated(self, model: ALSModel, k: int) -> DataFrame:
        active_authors = self.authors.where("active").select(
            "user", "count", "author_id"
        )
        users = active_authors.join(model.userFactors.toDF("user", "factors"), "user")
        top_k = recommend_top_k(
            users, model.itemFactors.toDF("item", "factors"), self.numbered, k
        )
        return top_k.join(active_authors, "user").select("author_id", "item", "rating")


def model_beats_popularity(training: DataFrame, k: int) -> bool:
    """Test whether ALS significantly beats popularity on a leave-last-out validation split."""
    split = InteractionHistory(*hold_out_last(training, min_questions=2))
    if split.held_out.count() <= _SIGNIFICANCE_THRESHOLD**2:
        return False
    hits = split.hits(
        model=split.suggest(split.fit(), k), popular=split.suggest(None, k)
    )
    wins, losses = hits.selectExpr(
        "count_if(model > popular)", "count_if(model < popular)"
    ).first()
    return wins - losses > _SIGNIFICANCE_THRESHOLD * (wins + losses) ** 0.5


def _add_row_index(df: DataFrame, order_by: list[str], index_col: str) -> DataFrame:
    with_constant_key = df.selectExpr("*", "0 AS everyone")
    ranked = with_window_measures(
        with_constant_key, ["everyone"], order_by, place=sum_before("1")
    )
    return stage(ranked.selectExpr(*df.columns, f"int(place) AS {index_col}"))
