import hashlib
import struct
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_query_plan, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    prose,
    read_parquet_rows,
    make_sliced_array,
)
from threadlake.llm import bpe, jobs
from threadlake.llm.pretokens import PATTERN, split_pre_tokens
from threadlake.llm.vocabulary import encode_word, load_ranks

EDGE_CASE_TEXT_STRATEGY = st.text("'strevmld aZ1٣.\n\t\x1c\x85 　é語🙂", max_size=25)


@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=10), max_size=5))
@settings(max_examples=600, deadline=None)
def test_batch_pre_tokenization_matches_regex(texts):
    words = split_pre_tokens(make_sliced_array(texts))
    pre_tokens = [
        token.decode() for token in words.distinct.take(words.slots).to_pylist()
    ]
    assert [pre_tokens[start:end] for start, end in pairwise(words.bounds)] == [
        PATTERN.findall(text) for text in texts
    ]


@given(EDGE_CASE_TEXT_STRATEGY | st.text("aeinrst", max_size=60))
@settings(max_examples=400, deadline=None)
def test_encode_word_matches_reference_encoder(ranks, encode, text):
    encoded_words = (
        encode_word(word.encode(), ranks) for word in PATTERN.findall(text)
    )
    assert sum(encoded_words, []) == encode(text)


@pytest.mark.parametrize("frequent_words", [0, 20, 2**19])
def test_token_ids_are_independent_of_broadcast_size(
    spark, ranks, encode, frequent_words
):
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 3000), prose(2)])]
    rows += [
        rows[4],
        rows[4],
        (4, "shares an id"),
        (None, "no id"),
        (None, "no id either"),
    ]
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, rows, "ids", "word"), ranks, frequent_words
    )
    result = collect_rows(
        bpe.decode_documents(encoded_df.selectExpr("*", "ids AS position"), ranks)
    )
    assert Counter(
        (r["doc_id"], *r["position"], r["decoded"].decode()) for r in result
    ) == Counter((doc_id, *encode(text), text or "") for doc_id, text in rows)


def test_lexicon_has_one_row_per_distinct_word(spark, ranks):
    docs_df = create_documents_df(spark, [(1, "to be or not to be"), (2, " be")])
    counts = [
        (row["word"], row["occurrences"])
        for row in collect_rows(bpe.build_lexicon(docs_df, ranks))
    ]
    assert sorted(counts) == [
        (b" be", 3),
        (b" not", 1),
        (b" or", 1),
        (b" to", 1),
        (b"to", 1),
    ]


def test_decode_returns_null_for_unknown_ids_and_avoids_shuffle(spark, ranks, encode):
    rows = [(1, encode("fine")), (2, [0, 99_999]), (3, [None]), (4, None), (5, [])]
    decoded_df = bpe.decode_documents(
        create_df(spark, rows, "id INT, ids ARRAY<INT>", "decoded"), ranks
    )
    assert dict(decoded_df.collect()) == {1: b"fine", 2: None, 3: None, 4: b"", 5: b""}
    assert "BroadcastHashJoin" in get_query_plan(
        decoded_df
    ) and "hashpartitioning" not in get_query_plan(decoded_df)


def test_empty_input_returns_no_rows(spark, ranks):
    encoded_df = bpe.encode_documents(create_documents_df(spark, []), ranks)
    assert jobs.decode_and_digest(encoded_df, ranks).collect() == []


def test_load_ranks_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        load_ranks(str(tmp_path / "ranks"))


def test_round_trip_job_hashes_token_ids_and_decoded_text(spark, sample_tables, encode):
    expected = []
    for row in read_parquet_rows(sample_tables, "documents"):
        ids = encode(row["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(jobs.bpe_round_trip(spark, sample_tables).collect()) == sorted(
        expected
    )
