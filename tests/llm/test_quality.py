import math
import random
import string
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex
import xxhash

from tests.compare import collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_parquet_rows,
    generate_words,
)
from threadlake.llm import jobs, quality
from threadlake.llm.batches import splitmix64
from threadlake.llm.quality import (
    fit_label_model,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from threadlake.llm.unspaced import cut_word

# Synthetic text written for these tests.
CHINESE_PROSE = (
    "去年秋天，我们搬到了河边的一座小城。这里的早晨很安静，街上只有卖豆浆的铺子开着门。"
    "邻居是一位退休的老师，他每天都在院子里修剪花草，也常常给孩子们讲从前的故事。"
    "到了周末，集市上挤满了从乡下来的农民，他们带着新鲜的蔬菜和自己酿的米酒。"
    "起初我并不习惯这种缓慢的生活，总觉得时间被浪费了。后来才明白，有些事情是急不得的。"
)


def junk(seed):
    """Generate deliberately low-quality text in one of four styles, chosen by the seed."""
    return [
        prose(seed).upper().replace(" ", "!! "),
        prose(seed).replace(" ", "$$$ "),
        " | ".join(generate_words(seed, 80)),
        " ".join(generate_words(seed, 3) * 50),
    ][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = true_labels * np.where(rng.random((30_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_junk == pytest.approx(accuracies, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(1) >= 0) == is_good
    )


def test_model_fit_on_bounded_sample_classifies_unseen_documents(spark):
    corpus = [*map(prose, range(400)), *map(junk, range(80)), *EDGE_CASE_TEXTS]
    duplicate_rows = [(0, corpus[0])] * 200
    model = fit_quality_model(
        create_documents_df(spark, [*enumerate(corpus), *duplicate_rows]),
        sample_rows=300,
    )
    good_texts = [*map(prose, range(1000, 1040)), prose(1, 3000), "A short note."]
    bad_texts = [*map(junk, range(1000, 1040)), None, "", " \n"]
    unseen_df = create_documents_df(
        spark,
        [(None, text) for text in good_texts + good_texts + bad_texts],
        "quality",
        "ticket",
    )
    filtered_df = filter_by_quality(unseen_df, model)
    assert filtered_df.dtypes == unseen_df.dtypes
    assert [row["text"] for row in collect_rows(filtered_df)] == good_texts + good_texts
    assert [row["quality"] for row in collect_rows(score_quality(unseen_df, model))][
        -3:
    ] == [0, 0, 0]


@pytest.mark.parametrize("count", [0, 1, 200])
def test_keeps_all_rows_of_clean_corpus(spark, count):
    clean_df = create_documents_df(
        spark, [(seed, prose(seed, 1 + seed % 20)) for seed in range(count)]
    )
    assert filter_by_quality(clean_df, fit_quality_model(clean_df)).count() == count


def test_job_agrees_with_held_out_labels(spark, sample_tables):
    kept_by_id = dict(
        jobs.quality_scores(spark, sample_tables).select("doc_id", "kept").collect()
    )
    ids_with_text = {
        row["doc_id"]
        for row in read_parquet_rows(sample_tables, "documents")
        if row["text"]
    }
    labels = [
        row
        for row in read_parquet_rows(sample_tables, "labels")
        if row["doc_id"] in ids_with_text
    ]
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.99
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.1
    )


def make_unspaced_gibberish():
    """Generate repetitive and random junk texts that contain no spaces."""
    rng = random.Random(0)
    ascii_chars = string.ascii_letters + string.digits + string.punctuation
    alphabets = string.ascii_lowercase, ascii_chars, [*map(chr, range(0x4E00, 0x9FA6))]
    noise = ("".join(rng.choices(alphabet, k=8000)) for alphabet in alphabets)
    return [
        "!" * 5000,
        "点击领取免费优惠券" * 400,
        "加微信，赚大钱！" * 300,
        "哈" * 3000,
        *noise,
    ]


@pytest.mark.parametrize("is_in_corpus", [False, True])
def test_drops_unspaced_junk_and_keeps_unspaced_prose(
    spark, sample_tables, is_in_corpus
):
    url = "https://example.test/" + "-".join(generate_words(1, 12))
    good_texts = [CHINESE_PROSE, CHINESE_PROSE[:40], f"{prose(1)} See {url}"]
    bad_texts = make_unspaced_gibberish()
    unspaced_df = create_documents_df(spark, enumerate(good_texts + bad_texts))
    corpus_df = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    model = fit_quality_model(
        corpus_df.union(unspaced_df) if is_in_corpus else corpus_df
    )
    assert [
        row["doc_id"] for row in collect_rows(filter_by_quality(unspaced_df, model))
    ] == [0, 1, 2]
    min_good_score = min(
        row["quality"] for row in collect_rows(score_quality(unspaced_df, model))[:3]
    )
    assert filter_by_quality(unspaced_df, model, min_good_score).count() == 3
    assert (
        filter_by_quality(unspaced_df, model, math.nextafter(min_good_score, 2)).count()
        < 3
    )


@cache
def spelling_traits(word):
    traits = [
        trait
        for trait, pattern in quality._TRAIT_PATTERNS.items()
        if regex.search(pattern, word)
    ]
    return sum(
        {
            *traits,
            *[quality.WordTrait.STOP_WORD] * (word.lower() in quality._STOP_WORDS),
        }
    )


def plain_traits(text):
    words = [
        segment
        for token in regex.findall(r"[^ \t-\r]+", text or "")
        for segment in cut_word(token)
    ]
    seen_trigrams, word_traits = set(), []
    for i, word in enumerate(words):
        trigram = tuple(words[max(i - 2, 0) : i + 1])
        context_traits = quality.WordTrait.STUTTER * (trigram[-2:] == (word, word))
        context_traits += quality.WordTrait.SEEN_NEARBY * (
            word in words[i // 100 * 100 : i]
        )
        context_traits += quality.WordTrait.ENDS_SEEN_PHRASE * (
            trigram in seen_trigrams
        )
        word_traits.append((word, spelling_traits(word) + context_traits))
        seen_trigrams.add(trigram)
    return word_traits


def reference_votes(word_traits):
    for trait, good_threshold, junk_threshold, min_words in quality.LABELLING_FUNCTIONS:
        fraction = sum(traits & int(trait) != 0 for _, traits in word_traits) / len(
            word_traits
        )
        normalized = (fraction - good_threshold) / (junk_threshold - good_threshold)
        yield ((normalized <= 0) - (normalized >= 1)) * (len(word_traits) >= min_words)


def reference_label_model(pattern_counts):
    posterior = {votes: max(1 - votes.count(-1) / 2, 0) for votes in pattern_counts}
    for _ in range(100):
        prior, accuracies = (
            sum(pattern_counts[v] * posterior[v] for v in posterior) + 3
        ) / (pattern_counts.total() + 4), {}
        for label in (1, -1):
            mass = {
                v: n * (posterior[v] if label == 1 else 1 - posterior[v])
                for v, n in pattern_counts.items()
            }
            accuracies[label] = [
                (sum(mass[v] for v in mass if v[i] == label) + 9)
                / (sum(mass[v] for v in mass if v[i]) + 10)
                for i in range(len(quality.LABELLING_FUNCTIONS))
            ]
        for votes in pattern_counts:
            good_likelihood, junk_likelihood = (
                math.prod(
                    p if vote == label else 1 - p
                    for vote, p in zip(votes, label_accuracies)
                    if vote
                )
                for label, label_accuracies in accuracies.items()
            )
            posterior[votes] = (
                prior
                * good_likelihood
                / (prior * good_likelihood + (1 - prior) * junk_likelihood)
            )
    return [prior, *accuracies[1], *accuracies[-1]]


@cache
def mixed(number):
    return int(splitmix64(np.array([number], np.uint64))[0])


def reference_score(word_traits, model):
    total, previous_code = 0, 0
    for word, traits in word_traits:
        trait_code = min(traits, int(quality.WordTrait.NO_WORD))
        hashes = xxhash.xxh3_64_intdigest(word), mixed(previous_code << 16 | trait_code)
        total += (
            sum(model.weights[feature_hash % 2**16] for feature_hash in hashes)
            + model.weights[2**16 + trait_code]
        )
        previous_code = trait_code + 1
    margin = model.labels.prior_odds + total / (len(word_traits) + 20)
    return bool(word_traits) / (1 + math.exp(-margin))


def test_job_matches_reference_label_model_and_scores(spark, sample_tables, tmp_path):
    texts = [row["text"] for row in read_parquet_rows(sample_tables, "documents")]
    texts += [CHINESE_PROSE, *make_unspaced_gibberish(), None, ""]
    corpus_df = create_documents_df(spark, enumerate(texts))
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    model = fit_quality_model(corpus_df)
    traits_per_doc = list(map(plain_traits, texts))
    expected_params = reference_label_model(
        Counter(
            tuple(reference_votes(word_traits))
            for word_traits in traits_per_doc
            if word_traits
        )
    )
    assert np.hstack(model.labels) == pytest.approx(expected_params)
    scores = jobs.quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected_scores = [
        reference_score(word_traits, model) for word_traits in traits_per_doc
    ]
    assert [row.score for row in scores] == pytest.approx(expected_scores, abs=1e-6)
