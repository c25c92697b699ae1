"""Tests that models beat their baselines on held-out data, avoid label leakage and handle edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.brute_force.tables import STORE_ORDER, Tables, group_rows, get_latest_by_key
from tests.compare import assert_dataframes_equal, collect_rows
from threadlake.models import retrieval, topics
from threadlake.models.themes import fit_themes
from threadlake.plans import learning
from threadlake.sources import versions
from threadlake.sources.tables import read_table

MODEL_JOBS = [
    learning.predict_answer_upvotes,
    learning.classify_card_topics,
    learning.segment_authors,
    learning.recommend_questions,
    learning.discover_answer_themes,
]


def read_model_report(spark, output_dir):
    [report] = spark.read.json(
        f"{versions.latest_path(spark, str(output_dir))}/report"
    ).collect()
    return report


def is_test(key):
    return key.endswith(("0", "1"))


def test_upvote_predictions_beat_mean_baseline(spark, larger_tables, tmp_path):
    labels = {
        key: math.log1p(row["agree_count"])
        for key, row in Tables(larger_tables).current("answer").items()
        if row["agree_count"] is not None and row["agree_count"] >= 0
    }
    train_mean = np.mean([value for key, value in labels.items() if not is_test(key)])
    predictions = learning.predict_answer_upvotes(
        spark, larger_tables, str(tmp_path)
    ).collect()
    assert sorted(row.answer_id for row in predictions) == sorted(
        filter(is_test, labels)
    )
    rmse = np.sqrt(
        np.mean([(labels[row.answer_id] - row.predicted) ** 2 for row in predictions])
    )
    baseline_rmse = np.sqrt(
        np.mean([(labels[row.answer_id] - train_mean) ** 2 for row in predictions])
    )
    assert rmse < 0.9 * baseline_rmse
    report = read_model_report(spark, tmp_path)
    assert [report.rmse, report.baseline_rmse] == pytest.approx([rmse, baseline_rmse])


def test_topic_predictions_beat_majority_class_baseline(spark, larger_tables, tmp_path):
    cards = [
        c
        for c in Tables(larger_tables)["card_records"]
        if c["kind"] == "topic" and c["answer_url"]
    ]
    labels = {
        url: row["subject_id"]
        for url, row in get_latest_by_key(cards, ["answer_url"], STORE_ORDER).items()
    }
    predictions = learning.classify_card_topics(
        spark, larger_tables, str(tmp_path)
    ).collect()
    assert sorted(row.answer_url for row in predictions) == sorted(
        filter(is_test, labels)
    )
    accuracy = np.mean(
        [labels[row.answer_url] == row.predicted_topic for row in predictions]
    )
    report = read_model_report(spark, tmp_path)
    assert report.accuracy == pytest.approx(accuracy)
    assert accuracy > report.baseline_accuracy + 0.5


def test_author_clusters_are_compact_and_converged(spark, larger_tables, tmp_path):
    authors = learning.segment_authors(spark, larger_tables, str(tmp_path)).collect()
    answers_by_author = group_rows(
        Tables(larger_tables).current("answer").values(), "author_id"
    )
    assert sorted(row.author_id for row in authors) == sorted(
        answers_by_author.keys() - {None, "0"}
    )
    for row in authors:
        answer_metrics = [
            (a["agree_count"] or 0, a["comment_count"] or 0, len(a["body"] or ""))
            for a in answers_by_author[row.author_id]
        ]
        assert row[1:5] == pytest.approx(
            [len(answer_metrics), *np.clip(answer_metrics, 0, None).mean(axis=0)]
        )

    features = np.log1p([row[1:5] for row in authors])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in authors])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() < 0.5 * (features**2).sum()
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() > 0.95
    assert versions.read_latest(spark, str(tmp_path)).count() == 5


def split_history(input_dir):
    records = [
        r
        for r in Tables(input_dir)["answer_records"]
        if r["author_id"] not in (None, "0")
    ]
    interactions = get_latest_by_key(
        records, ["author_id", "question_id"], ["record_id"]
    ).values()
    train, held_out = {}, {}
    for author, rows in group_rows(
        (r for r in interactions if r["question_id"] is not None), "author_id"
    ).items():
        train[author] = [
            row["question_id"] for row in sorted(rows, key=lambda r: r["record_id"])
        ]
        if len(rows) >= 3:
            held_out[author] = train[author].pop()
    return (
        train,
        held_out,
        Counter(question for questions in train.values() for question in questions),
    )


def check_suggestions(recommendations_df, train, held_out, popularity):
    recs_by_author = group_rows(collect_rows(recommendations_df), "author_id")
    assert recs_by_author.keys() <= held_out.keys()
    for author in held_out:
        candidates = popularity.keys() - train[author]
        ranks = {row["question_id"]: row["place"] for row in recs_by_author[author]}
        assert ranks.keys() <= candidates and len(ranks) == len(recs_by_author[author])
        assert sorted(ranks.values()) == list(range(1, min(len(candidates), 10) + 1))
    return sum(
        row["question_id"] == held_out[a] for a in held_out for row in recs_by_author[a]
    )


def test_recommendations_beat_popularity_baseline(spark, larger_tables, tmp_path):
    train, held_out, popularity = history = split_history(larger_tables)
    hits = check_suggestions(
        learning.recommend_questions(spark, larger_tables, str(tmp_path)), *history
    )
    popular_questions = sorted(
        popularity, key=lambda question: (-popularity[question], question)
    )
    baseline_hits = sum(
        q in [p for p in popular_questions if p not in train[a]][:10]
        for a, q in held_out.items()
    )
    assert hits > 1.5 * baseline_hits
    report = read_model_report(spark, tmp_path)
    hit_rates = [hits / len(held_out), baseline_hits / len(held_out)]
    assert [report.hit_rate, report.baseline_hit_rate] == pytest.approx(hit_rates)


def test_recommends_unseen_questions_to_prolific_author(any_spark, site, tmp_path):
    for question in range(45):
        site.record(
            "answer", author_id=f"casual{question % 11}", question_id=str(question)
        )
        if question < 30:
            site.record("answer", author_id="prolific", question_id=str(question))
    input_dir = site.write(tmp_path)
    check_suggestions(
        learning.recommend_questions(any_spark, input_dir), *split_history(input_dir)
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, site, tmp_path):
    rng = random.Random(5)
    for i in range(200):
        body = "".join(rng.choices("山水火木金土", k=rng.randint(0, 30)))
        group_keys = dict(question_id=str(rng.randrange(40)), author_id=f"u{i % 20}")
        site.record(
            "answer", answer_id=str(i), **group_keys, body=body, agree_count=len(body)
        )
        site.record(
            "card", kind="topic", subject_id=body[:1], answer_url=str(i), body=body
        )
    held_out_answers = [
        site.record("answer", author_id=f"u{author}", question_id="new")
        for author in range(20)
    ]
    original_dir = site.write(tmp_path / "before")
    for answer, card in zip(site.rows["answer_records"], site.rows["card_records"]):
        if is_test(answer["answer_id"]):
            answer.update(agree_count=10**6, comment_count=9, thanks_count=9)
            card.update(subject_id="other")
    for record in held_out_answers:
        record.update(question_id=f"new for {record['author_id']}")
    relabeled_dir = site.write(tmp_path / "after")
    for job, label_col in (
        (learning.predict_answer_upvotes, "actual"),
        (learning.classify_card_topics, "topic_id"),
        (learning.recommend_questions, "none"),
    ):
        assert_dataframes_equal(
            job(spark, relabeled_dir), job(spark, original_dir).drop(label_col)
        )


@pytest.mark.parametrize("seed", range(3))
def test_recommender_falls_back_to_popularity_without_preference_signal(
    spark, site, tmp_path, seed
):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 201)]
    for author in range(1500):
        for question in rng.choices(range(200), weights, k=5):
            site.record("answer", author_id=f"u{author}", question_id=str(question))
    learning.recommend_questions(spark, site.write(tmp_path), f"{tmp_path}/out")
    report = read_model_report(spark, tmp_path / "out")
    assert report.hit_rate == report.baseline_hit_rate > 0.3 and not report.uses_model


def test_topic_classifier_handles_many_classes(spark, site, tmp_path):
    for topic in range(3000):
        for suffix in "02":
            card_fields = dict(
                kind="topic", subject_id=str(topic), answer_url=f"{topic}/{suffix}"
            )
            site.record("card", **card_fields, body=f"word{topic}")
    predictions_df = learning.classify_card_topics(spark, site.write(tmp_path))
    assert predictions_df.where("predicted_topic = topic_id").count() == 3000


def test_fit_themes_uses_every_document_in_large_corpus(spark):
    corpus_df = spark.range(35_000).selectExpr(
        "array(int(id), int(35000 + id % 3)) AS features"
    )
    model = fit_themes(corpus_df, count=3)
    assert model.masses.sum(axis=1)[:35_000] == pytest.approx(
        model.weights[:35_000], rel=1e-3
    )


@pytest.mark.parametrize("vocabulary", [15, 60])
def test_recovers_themes_from_synthetic_corpus(spark, site, tmp_path, vocabulary):
    rng = random.Random(2)
    for i in range(900):
        words = (f"theme{i % 3}word{rng.randrange(vocabulary)}" for _ in range(12))
        site.record(
            "answer", answer_id=str(i), question_id=str(i % 3), body=" ".join(words)
        )
    site.record("answer", answer_id="no text")
    rows = collect_rows(
        learning.discover_answer_themes(spark, site.write(tmp_path), count=3)
    )
    assert len(rows) == 901
    assert [row["answer_id"] for row in rows if row["theme"] is None] == ["no text"]
    assigned_rows = [row for row in rows if row["mix"]]
    assert all(sum(row["mix"]) == pytest.approx(1) for row in assigned_rows)
    is_correct = [
        row["theme_terms"][0].startswith(f"theme{row['question_id']}")
        for row in assigned_rows
    ]
    assert np.mean(is_correct) > 0.95


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_tables_give_empty_results(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "keys", [["10"], ["10", "12"]], ids=["no training", "one training row"]
)
def test_models_handle_minimal_training_data(spark, site, tmp_path, keys):
    for key in keys:
        site.record("answer", answer_id=key, author_id=key, agree_count=0)
        site.record("card", kind="topic", subject_id="t", answer_url=key)
    input_dir = site.write(tmp_path)
    assert learning.predict_answer_upvotes(spark, input_dir).collect() == [("10", 0, 0)]
    expected_topic = "t" if len(keys) > 1 else None
    assert learning.classify_card_topics(spark, input_dir).collect() == [
        ("10", "t", expected_topic)
    ]
    assert [
        row.segment for row in learning.segment_authors(spark, input_dir).collect()
    ] == [0] * len(keys)
    assert learning.discover_answer_themes(spark, input_dir).count() == len(keys)


def test_predictions_are_finite_on_edge_case_rows(any_spark, awkward_tables):
    predictions = learning.predict_answer_upvotes(any_spark, awkward_tables).collect()
    assert predictions and all(math.isfinite(row.predicted) for row in predictions)


def test_top_k_with_norm_pruning_matches_brute_force_and_stops_early(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    user_factors = rng.normal(size=(30, 4)).round(2)
    item_factors = (
        rng.normal(size=(400, 4)).round(2) * 0.95 ** rng.permutation(400)[:, None]
    )
    seen_pairs = {
        (user, int(item)) for user in range(30) for item in rng.choice(400, 5 * user)
    }
    seen_counts = Counter(user for user, _ in seen_pairs)
    block_calls, original_fn = [], retrieval._offers
    monkeypatch.setattr(
        retrieval, "_offers", lambda *args: block_calls.append(1) or original_fn(*args)
    )
    recommendations_df = retrieval.recommend_top_k(
        spark.createDataFrame(
            [
                (user, factors, seen_counts[user])
                for user, factors in enumerate(user_factors.tolist())
            ],
            "user INT, factors ARRAY<DOUBLE>, count INT",
        ),
        spark.createDataFrame(
            list(enumerate(item_factors.tolist())), "item INT, factors ARRAY<DOUBLE>"
        ),
        spark.createDataFrame(list(seen_pairs), "user INT, item INT"),
        places=5,
        block_items=40,
    )
    rankings = [
        [
            (user, item)
            for item in np.argsort(-ratings).tolist()
            if (user, item) not in seen_pairs
        ]
        for user, ratings in enumerate(user_factors @ item_factors.T)
    ]
    expected = [pair for pairs in rankings for pair in pairs[:5]]
    assert sorted(recommendations_df.select("user", "item").collect()) == sorted(
        expected
    )
    assert 1 < len(block_calls) <= 3


def test_topic_predictions_are_independent_of_block_size(spark, sample_tables):
    cards_df = read_table(spark, sample_tables, "card_records").where("kind = 'topic'")
    examples_df = topics.with_terms(cards_df).selectExpr(
        "record_id", "subject_id AS topic_id", "terms"
    )
    model = topics.TopicModel.fit(examples_df.where("record_id % 2 = 0"))
    blockwise_df = model.predict(examples_df, "record_id", model.weights.count() // 2)
    assert_dataframes_equal(blockwise_df, model.predict(examples_df, "record_id"))
