"""Model training jobs. Each publishes its model and report as the next version of ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.concurrency import run_concurrently
from threadlake.functions.text import character_pairs
from threadlake.models import recommender, segments, themes, topics
from threadlake.models.upvotes import UpvoteModel, extract_answer_features
from threadlake.operators.records import current
from threadlake.plans.current import read_current_answers
from threadlake.sources import versions
from threadlake.sources.scratch import cached, resolve_output_folder, stage
from threadlake.sources.sizes import ensure_parallelism
from threadlake.sources.tables import read_table


def predict_answer_upvotes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict ln(1 + upvotes) for held-out answers, to identify those that outperform expectations.

    The report compares test RMSE with a baseline that always predicts the training mean.
    """
    answers = extract_answer_features(read_table(spark, folder, "answer_records"))
    train_df, test_df = _train_test_split(stage(answers), "answer_id")
    baseline = train_df.agg(F.avg("actual")).first()[0]
    with versions.draft(
        spark, resolve_output_folder(spark, output, "upvote-model")
    ) as draft_path:
        if baseline is None:
            predictions = test_df.withColumn("predicted", F.lit(0.0))
        else:
            UpvoteModel.fit(train_df).save(spark, f"{draft_path}/model")
            predictions = UpvoteModel.load(spark, f"{draft_path}/model").predict(
                test_df
            )
        predictions = stage(predictions.select("answer_id", "actual", "predicted"))
        predictions.selectExpr(
            "count(*) AS test_answers",
            "sqrt(avg(pow(actual - predicted, 2))) AS rmse",
            f"sqrt(avg(pow(actual - {baseline or 0}D, 2))) AS baseline_rmse",
        ).write.json(f"{draft_path}/report")
    return predictions


def classify_card_topics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a text classifier on topic hot lists and predict topics of held-out answers and articles.

    The report compares test accuracy with a majority-class baseline.
    """
    cards = read_table(spark, folder, "card_records").where("kind = 'topic'")
    examples = current(cards, "answer_url", "subject_id", "title", "body")
    examples = topics.with_terms(examples).selectExpr(
        "answer_url", "subject_id topic_id", "terms"
    )
    train_df, test_df = _train_test_split(stage(examples), "answer_url")
    with versions.draft(
        spark, resolve_output_folder(spark, output, "topic-model")
    ) as draft_path:
        topics.TopicModel.fit(train_df).save(f"{draft_path}/model")
        model = topics.TopicModel.load(spark, f"{draft_path}/model")
        predictions = model.predict(test_df, "answer_url")
        predictions = stage(
            predictions.select("answer_url", "topic_id", "predicted_topic")
        )
        predictions.withColumn("commonest", model.commonest().scalar()).selectExpr(
            "count(*) AS test_examples",
            "avg(IF(topic_id = predicted_topic, 1, 0)) AS accuracy",
            "avg(IF(topic_id = commonest, 1, 0)) AS baseline_accuracy",
        ).write.json(f"{draft_path}/report")
    return predictions


def segment_authors(
    spark: SparkSession, folder: str, output: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster authors into segments by activity and engagement, and publish the centroids.

    The features are answer count and mean upvotes, comments and length. Anonymous answers are
    excluded, and segment numbers are arbitrary.
    """
    author_metrics = segments.compute_author_metrics(
        read_table(spark, folder, "answer_records")
    )
    segmented = segments.assign_segments(stage(author_metrics), count)
    versions.publish(
        segments.compute_segment_centroids(segmented),
        resolve_output_folder(spark, output, "segments"),
    )
    return segmented


def recommend_questions(
    spark: SparkSession, folder: str, output: str | None = None, places: int = 10
) -> DataFrame:
    """Recommend questions that each active author is likely to answer, to guide future crawls.

    Each active author's last question is held out. The report compares the hit rate on those
    questions with a popularity baseline and records whether a model was used.
    """
    interactions = recommender.build_interactions(
        read_table(spark, folder, "answer_records")
    )
    train_df, test_df = recommender.hold_out_last(interactions, min_questions=3)

    def fit_and_recommend() -> tuple:
        history = recommender.InteractionHistory(train_df, test_df)
        model = None if test_df.isEmpty() else history.fit()
        return history, model, stage(history.suggest(model, places))

    # Validation fits a separate model, so the final fit can run concurrently with it.
    (history, model, recommendations), beats_baseline = run_concurrently(
        spark,
        fit_and_recommend,
        lambda: recommender.model_beats_popularity(train_df, places),
    )
    if not beats_baseline:
        model, recommendations = None, stage(history.suggest(None, places))
    report = history.hits(
        model=recommendations, popular=history.suggest(None, places)
    ).selectExpr(
        "count(*) AS authors",
        "avg(int(model)) AS hit_rate",
        "avg(int(popular)) AS baseline_hit_rate",
        f"{model is not None} AS uses_model",
    )
    with versions.draft(
        spark, resolve_output_folder(spark, output, "recommender")
    ) as draft_path:
        run_concurrently(
            spark,
            lambda: model and model.save(f"{draft_path}/model/factors"),
            lambda: history.authors.write.parquet(f"{draft_path}/model/authors"),
            lambda: history.questions.write.parquet(f"{draft_path}/model/questions"),
            lambda: report.write.json(f"{draft_path}/report"),
        )
    return recommendations


def discover_answer_themes(
    spark: SparkSession, folder: str, output: str | None = None, count: int = 12
) -> DataFrame:
    """Discover ``count`` themes in the current answers with an unsupervised topic model.

    Each answer gets its theme distribution (``mix``, summing to 1), its dominant ``theme`` and that
    theme's top terms. All three are null for answers with no terms. The report lists every theme's
    terms and weights.
    """
    answers = read_current_answers(spark, folder, "question_id", "body")
    documents = stage(
        answers.withColumn("features", themes.hash_terms(character_pairs("body")))
    )
    documents = ensure_parallelism(documents, themes.MIN_BYTES_PER_TASK)
    with cached(documents.select("features")) as features:
        model = themes.fit_themes(features, count)
    if model is None:
        return documents.selectExpr(
            "answer_id",
            "question_id",
            "CAST(NULL AS INT) AS theme",
            "CAST(NULL AS ARRAY<STRING>) AS theme_terms",
            "CAST(NULL AS ARRAY<DOUBLE>) AS mix",
        )
    with versions.draft(
        spark, resolve_output_folder(spark, output, "theme-model")
    ) as draft_path:
        model.as_table(spark).write.parquet(f"{draft_path}/model")
        terms = documents.select(F.explode(character_pairs("body")).alias("term"))
        top_terms = stage(
            themes.get_top_terms(spark.read.parquet(f"{draft_path}/model"), terms)
        )
        top_terms.write.json(f"{draft_path}/report")
    assignments = themes.assign_themes(documents, model).join(
        F.broadcast(top_terms), "theme", "left"
    )
    return assignments.select("answer_id", "question_id", "theme", "theme_terms", "mix")


def _train_test_split(examples: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split deterministically into training and test sets. Ids ending in 0 or 1 form the test set."""
    is_test = F.expr(f"right({key}, 1) IN ('0', '1')")
    return examples.where(~is_test), examples.where(is_test)
