import logging
import random
import re
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    read_parquet_rows,
    make_sliced_array,
    generate_words,
)
from threadlake.llm import jobs, shingles
from threadlake.llm.minhash import drop_near_duplicates, find_near_duplicates
from threadlake.sources.scratch import Workspace


def reference_shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_duplicate_groups(rows, percent):
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def apply_word_edits(words, seed, num_edits):
    edited, rng = list(words), random.Random(seed)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
    return edited


@given(st.lists(st.text("aAÉé \t\n\x0b\x1c ", max_size=40), min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_hashed_shingles_match_string_shingles(texts):
    hashed = list(shingles.hash_shingles(make_sliced_array(texts), 5))
    for text, hashes in zip(texts, hashed, strict=True):
        expected = reference_shingles(text)
        assert (
            len(hashes) == len(shingles.shingle_set(text.encode(), 5)) == len(expected)
        )
        assert len(np.intersect1d(hashes, hashed[0])) == len(
            expected & reference_shingles(texts[0])
        )


def test_signatures_are_minima_under_circulant_shifts():
    initial_perm, circulant_perm = permutations = shingles.generate_permutations(3)
    hashes = np.random.default_rng(0).integers(2**63, size=3000, dtype=np.uint64)
    minhash = shingles.CirculantMinHash(permutations, bands=200)
    positions = initial_perm[hashes % len(initial_perm)]
    assert minhash.signature(hashes)[:9].tolist() == [
        np.roll(circulant_perm, -shift)[positions].min() for shift in range(9)
    ]
    agreement = minhash.signature(hashes[:2400]) == minhash.signature(hashes[600:])
    assert agreement.mean() == pytest.approx(0.6, abs=0.05)


@pytest.mark.parametrize(
    "size, apart", [(3, 2), (130, 10), (5000, 700), (100_000, 9000)]
)
def test_bitmap_distance_is_lower_bound_on_set_difference(size, apart):
    hashes = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    bitmaps = [
        shingles.parity_bitmap(doc_hashes) for doc_hashes in (hashes, hashes[apart:])
    ]
    left, right = shingles.fold_bitmaps(bitmaps)
    assert 0.8 * apart <= np.bitwise_count(left ^ right).sum() <= apart


def test_skewed_buckets_miss_no_duplicates(spark):
    original = generate_words(1, 150)
    shared_prefix = generate_words(2, 120)
    sliding_source = generate_words(3, 400)
    texts = [apply_word_edits(original, seed, seed % 5) for seed in range(250)]
    texts += [
        shared_prefix + generate_words(100 + seed, 5 + seed % 40) for seed in range(150)
    ]
    texts += [sliding_source[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        apply_word_edits(generate_words(4, 30_000), seed, 200 * seed)
        for seed in range(4)
    ]
    # Pairs sharing 17 and 16 of 20 shingles: exactly at the Jaccard threshold and just below it.
    texts += [
        generate_words(5, 24),
        generate_words(5, 21),
        generate_words(6, 24),
        generate_words(6, 20),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.threadlake.groupRows", 100)
    input_df = create_documents_df(
        session, enumerate(texts), "bucket", "kept", "source"
    )
    result = find_near_duplicates(input_df, percent=85, tile_rows=16)
    assert sorted(result.collect()) == reference_duplicate_groups(enumerate(texts), 85)


def mutate_text(words, seed):
    """Replace (with a new or common word) or delete up to five words, and occasionally truncate."""
    edited, rng = list(words), random.Random(seed)
    for _ in range(seed % 6):
        position = rng.randrange(len(edited))
        replacements = [[f"edit{rng.random()}"], ["the"], []]
        edited[position : position + 1] = rng.choice(replacements)
    return edited[: len(edited) - rng.choice([0] * 20 + [5, 20])]


@pytest.mark.parametrize("percent", [70, 85])
def test_clusters_without_central_document_miss_no_duplicates(spark, percent):
    texts = [
        mutate_text(generate_words(1, 70), seed) for seed in range(500) if seed % 6
    ]
    texts += [apply_word_edits(generate_words(2, 150), seed, 2) for seed in range(300)]
    texts += [
        [f"own{seed}", f"own{seed}", *generate_words(3, 14 + seed % 9)]
        for seed in range(60)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result = find_near_duplicates(
        create_documents_df(spark, rows), percent, tile_rows=40
    )
    assert sorted(result.collect()) == reference_duplicate_groups(rows, percent)


def test_cost_scales_linearly_for_cluster_with_near_misses(spark, caplog, monkeypatch):
    original = generate_words(1, 150)
    staged_row_counts = []
    per_doc_costs = []

    def stage_and_count(workspace, df, original_stage=Workspace.stage):
        staged_df = original_stage(workspace, df)
        paths = (urlsplit(uri).path for uri in staged_df.inputFiles())
        staged_row_counts.extend(pq.read_metadata(path).num_rows for path in paths)
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_and_count)
    caplog.set_level(logging.INFO, "threadlake.llm.families")
    for size in (1500, 12_000):
        rows = [
            (seed, " ".join(apply_word_edits(original, seed, seed % 5)))
            for seed in range(size)
        ]
        result = find_near_duplicates(create_documents_df(spark, rows), 85).where(
            "component_id = 0"
        )
        original_shingles = reference_shingles(rows[0][1])
        similar_ids = {
            n
            for n, text in rows
            if shingles.meets_jaccard_threshold(
                reference_shingles(text), original_shingles, 85
            )
        }
        assert (
            similar_ids == {row.doc_id for row in result.collect()}
            and len(similar_ids) < 0.7 * size
        )
        screened_pairs = sum(sum(record.args) for record in caplog.records)
        per_doc_costs.append((sum(staged_row_counts) / size, screened_pairs / size))
        staged_row_counts.clear()
        caplog.clear()
    (small_rows, _), (large_rows, large_pairs) = per_doc_costs
    assert large_rows <= 1.1 * small_rows and large_pairs <= 1


@pytest.mark.parametrize("tile_rows", [1, 512])
def test_repeated_id_merges_components_of_all_its_texts(spark, tile_rows):
    words_a = generate_words(1, 100)
    words_b = generate_words(2, 100)
    rows = [
        (7, words_a),
        (7, words_b),
        (7, []),
        (8, words_a[1:]),
        (8, words_a[1:]),
        (3, words_b[1:]),
        (None, words_a),
    ]
    input_df = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in [*rows, (9, [])]]
    )
    result = find_near_duplicates(input_df, tile_rows=tile_rows).select(
        "doc_id", "component_id", "kept"
    )
    expected = {(7, 3, False): 3, (8, 3, False): 2, (3, 3, True): 1, (9, 9, True): 1}
    assert Counter(map(tuple, result.collect())) == {**expected, (None, None, True): 1}


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(generate_words(1, 100))
    other_text = " ".join(generate_words(2, 100))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, other_text),
        (9, "a second text"),
    ]
    rows += [(10, "A second text"), (None, text), (1, None), (2, None)]
    input_df = create_documents_df(spark, rows, "row", "place", "component_id")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter(
        [(3, text + " more"), (9, other_text), (None, text), (1, None), (2, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_matches_all_pairs_reference(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_tables, "documents")
    ]
    result = jobs.near_duplicate_documents(spark, sample_tables)
    assert sorted(result.collect()) == reference_duplicate_groups(rows, 85)
