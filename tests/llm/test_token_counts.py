import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    prose,
    read_parquet_rows,
)
from threadlake.llm import jobs
from threadlake.llm.token_counts import (
    Edit,
    TokenTree,
    apply_edits,
    edit_text,
    index_documents,
)
from threadlake.llm.vocabulary import encode_word

EDITS_SCHEMA = "doc_id BIGINT, start INT, end INT, replacement STRING"
FRAGMENT_STRATEGY = st.builds(
    str.__mul__, st.text("'slrev a1.\né", max_size=8), st.sampled_from([1, 1, 40])
)


@given(
    st.lists(
        st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 2, 90]), FRAGMENT_STRATEGY),
        max_size=30,
    )
)
@settings(max_examples=200, deadline=None)
def test_tree_sums_stay_exact_after_sequential_edits(ranks, encode, edits):
    text, tree = "", TokenTree.over(np.empty((0, 2)))
    for relative_offset, length, replacement in edits:
        start = int(relative_offset * len(text))
        end = min(start + length, len(text))
        expected = text[:start] + replacement + text[end:]
        edit = Edit(start, end, replacement)
        text, _ = edit_text(
            text, tree, lambda word: len(encode_word(word, ranks)), [edit]
        )
        tree = TokenTree.from_bytes(bytes(tree))
        assert text == expected
        assert tree.sums[1].tolist() == [len(text), len(encode(text))]
        assert (
            tree.sums[1 : len(tree.leaves)] == tree.sums[2::2] + tree.sums[3::2]
        ).all()


def apply_text_edits(text, edits):
    for start, end, replacement in sorted(edits, reverse=True):
        text = text[:start] + replacement + text[end:]
    return text


@given(
    st.lists(
        st.tuples(FRAGMENT_STRATEGY, FRAGMENT_STRATEGY, FRAGMENT_STRATEGY), max_size=12
    )
)
@settings(max_examples=400, deadline=None)
def test_batched_edits_match_full_reencoding(ranks, encode, segments):
    def count_tokens(word):
        return len(encode_word(word, ranks))

    text = ""
    edits = []
    tree = TokenTree.over(np.empty((0, 2)))
    for old, new, unchanged in segments:
        edits.append(Edit(len(text), len(text) + len(old), new))
        text += old + unchanged
    edit_text("", tree, count_tokens, [Edit(0, 0, text)])
    edited, reencoded_chars = edit_text(text, tree, count_tokens, edits)
    assert edited == "".join(new + unchanged for _, new, unchanged in segments)
    assert tree.sums[1].tolist() == [
        len(edited),
        len(encode(edited)),
    ] and reencoded_chars <= len(edited)


def test_large_edit_batch_is_applied_in_single_pass(spark, ranks, encode):
    text = prose(3, 4000)
    edits = [(start, start + start % 3, "ab ") for start in range(0, len(text) - 2, 7)]
    edits += [(0, 0, "another insertion "), (0, 2, "and a replacement")]
    index_df = index_documents(create_documents_df(spark, [(1, text)]), ranks)
    (row,) = collect_rows(
        apply_edits(
            index_df, create_df(spark, [(1, *e) for e in edits], EDITS_SCHEMA), ranks
        )
    )
    assert (
        row["text"] == apply_text_edits(text, edits)
        and row["applied_edits"] == len(edits) > 30_000
    )
    assert row["n_tokens"] == len(encode(row["text"]))
    assert row["reencoded_chars"] <= len(row["text"])


def test_job_matches_full_reencoding(spark, sample_tables, encode):
    rng, edits, expected = random.Random(0), [], []
    for row in read_parquet_rows(sample_tables, "documents"):
        text = row["text"] or ""
        offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(4)))
        doc_edits = {
            (a, b, rng.choice(["", "'ll", " é 12"]))
            for a, b in zip(offsets[::2], offsets[1::2])
        }
        edits += [(row["doc_id"], *edit) for edit in doc_edits]
        edited = apply_text_edits(text, doc_edits)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(encode(text)),
                len(encode(edited)),
                len(doc_edits),
                digest,
            )
        )
    result = jobs.token_counts_after_edits(
        spark, sample_tables, create_df(spark, edits, EDITS_SCHEMA)
    )
    assert sorted(result.drop("skipped_edits", "reencoded_chars").collect()) == sorted(
        expected
    )


def test_index_counts_tokens_for_every_row(spark, ranks, encode):
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 2000)]), (None, "no id"), (3, "one")]
    index_rows = collect_rows(
        index_documents(create_documents_df(spark, rows, "tree", "n_tokens"), ranks)
    )
    assert [(row["doc_id"], row["n_tokens"]) for row in index_rows] == [
        (doc_id, len(encode(text))) for doc_id, text in rows
    ]


def test_edit_at_any_offset_reencodes_only_nearby_text(spark, ranks, encode):
    text = "We'r  here, they'l\n\n stay " * 30 + prose(2, 200)
    edits = [
        (offset, offset, offset + offset % 2, "el "[offset % 3])
        for offset in range(750)
    ]
    index_df = index_documents(
        create_documents_df(spark, [(offset, text) for offset in range(750)]), ranks
    )
    for row in collect_rows(
        apply_edits(index_df, create_df(spark, edits, EDITS_SCHEMA), ranks)
    ):
        _, start, end, replacement = edits[row["doc_id"]]
        assert row["text"] == text[:start] + replacement + text[end:]
        assert row["n_tokens"] == len(encode(row["text"]))
        assert row["reencoded_chars"] < len(text) / 50


def test_skips_invalid_edits_and_supports_chained_edits(spark, ranks, encode):
    rows = [
        (1, "hello big world"),
        (2, None),
        (3, "as it was"),
        (None, "no id"),
        (2, None),
    ]
    valid_edits = [(1, 0, 5, "goodbye"), (1, 5, 9, None), (2, 0, 0, "now there's text")]
    invalid_edits = [
        (1, 0, 5, "goodbye"),
        (1, 3, 7, "x"),
        (1, 12, 10, "x"),
        (1, 14, 99, "x"),
    ]
    invalid_edits += [(1, None, 3, "x"), (1, -1, 0, "x"), (1, 11, None, "x")]
    invalid_edits += [(9, 0, 0, "x"), (None, 0, 1, "")]
    index_df = index_documents(create_documents_df(spark, rows), ranks)
    edited_df = apply_edits(
        index_df,
        create_df(spark, valid_edits + invalid_edits, EDITS_SCHEMA, "text", "given"),
        ranks,
    )
    assert sorted(
        edited_df.select("text", "applied_edits", "skipped_edits").collect()
    ) == [
        ("as it was", 0, 0),
        ("goodbye world", 2, 7),
        ("no id", 0, 0),
        *[("now there's text", 1, 0)] * 2,
    ]
    reedited_rows = collect_rows(
        apply_edits(
            edited_df, create_df(spark, [(1, 13, 13, "!")], EDITS_SCHEMA), ranks
        )
    )
    assert "goodbye world!" in {row["text"] for row in reedited_rows}
    assert all(row["n_tokens"] == len(encode(row["text"])) for row in reedited_rows)


def test_empty_input_returns_no_rows(spark, ranks):
    index_df = index_documents(create_documents_df(spark, []), ranks)
    assert (
        apply_edits(index_df, create_df(spark, [], EDITS_SCHEMA), ranks).collect() == []
    )
