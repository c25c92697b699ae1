import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    create_df,
    generate_words,
)
from threadlake.llm import jobs
from threadlake.llm.filter_audit import (
    audit_filter_orders,
    write_failing_ids,
    find_exact_duplicate_ids,
)


def reference_filter_audit(population, failing_ids, labelled_ids, orders):
    """Compute the expected audit by applying each filter order to the rows of each part."""
    rows = []
    for part in {part for _, part in population}:
        part_ids = [doc_id for doc_id, doc_part in population if doc_part == part]
        part_rows, shapley = [], Counter()
        for order in orders:
            remaining = part_ids
            for step, name in enumerate(order, 1):
                other_failures = set().union(
                    *(ids for other, ids in failing_ids.items() if other != name)
                )
                failures = [
                    doc_id for doc_id in part_ids if doc_id in failing_ids[name]
                ]
                removed = [
                    doc_id for doc_id in remaining if doc_id in failing_ids[name]
                ]
                row = {
                    "part": part,
                    "filter_order": list(order),
                    "step": step,
                    "filter": name,
                }
                row["redundant"] = sum(doc_id not in remaining for doc_id in failures)
                remaining = [doc_id for doc_id in remaining if doc_id not in removed]
                row |= {"kept": len(remaining), "removed": len(removed)}
                row["unique_fails"] = sum(
                    doc_id not in other_failures for doc_id in failures
                )
                for label, ids in labelled_ids.items():
                    row[f"{label}_lost"] = sum(doc_id in ids for doc_id in removed)
                shapley[name] += len(removed)
                part_rows.append(row)
        rows += [row | {"shapley": shapley[row["filter"]]} for row in part_rows]
    return rows


def create_id_tables(spark, id_sets):
    return {
        name: create_df(
            spark, [(n,) for n in [*ids, *ids]], "doc_id BIGINT", "bit", "part"
        )
        for name, ids in id_sets.items()
    }


@pytest.mark.parametrize(
    "orders", [None, [("none", "long"), ("spam",), ("long", "all", "spam")]]
)
def test_audit_matches_reference(any_spark, orders):
    rng = random.Random(1)
    population = [(n, rng.choice(["en", "de", "", None])) for n in range(60)]
    population += [(1, "en"), (1, "en"), (None, "de"), (None, "de"), (70, "clean")]
    failing_ids = {
        "long": {*rng.sample(range(60), 30), None, 99},
        "spam": {1, *rng.sample(range(60), 20)},
        "none": set(),
        "all": set(range(50)),
    }
    labelled_ids = {"good": {*range(0, 80, 2), None}, "rare": {1}}
    input_df = create_df(
        any_spark, population, "doc_id BIGINT, part STRING", "prefix", "cohort", "count"
    )
    tables = create_id_tables(any_spark, failing_ids), create_id_tables(
        any_spark, labelled_ids
    )
    audit_df = audit_filter_orders(input_df, *tables, orders)
    expected = reference_filter_audit(
        population, failing_ids, labelled_ids, orders or list(permutations(failing_ids))
    )
    assert_rows_equal(collect_rows(audit_df), expected, audit_df.columns)
    assert not re.search(
        r"Cartesian|NestedLoop|hashpartitioning\(doc_id#\d+L, \D",
        get_query_plan(audit_df),
    )


def test_writes_one_failing_id_table_per_filter(spark, tmp_path):
    input_df = create_documents_df(
        spark, [(1, "a"), (2, "bb"), (3, None), (None, "cc")], "filter"
    )
    filters = {
        "long": F.length("text") > 1,
        "never": F.lit(False),
        "odd": F.col("doc_id") % 2 == 1,
    }
    tables = write_failing_ids(input_df, filters, str(tmp_path / "failing"))
    actual = {
        name: {row.doc_id for row in ids_df.collect()}
        for name, ids_df in tables.items()
    }
    assert actual == {"long": {2, None}, "never": set(), "odd": {1, 3}}
    assert sorted(
        pq.read_table(tmp_path / "failing" / "filter=2")["doc_id"].to_pylist()
    ) == [1, 3]


def test_exact_duplicates_exclude_smallest_id(any_spark):
    rows = [
        *((n, "same") for n in range(10, 30)),
        (10, "same"),
        (None, "same"),
        (5, "Same"),
    ]
    duplicates_df = find_exact_duplicate_ids(
        create_documents_df(any_spark, [*rows, (1, None), (2, "")], "digest", "first")
    )
    assert sorted(row.doc_id for row in duplicates_df.collect()) == [2, *range(11, 30)]


def test_rejects_invalid_filter_orders(spark):
    population_df = create_df(spark, [], "doc_id BIGINT, part STRING")
    for order in (["a", "a"], ["b"], []):
        with pytest.raises(ValueError, match="each once"):
            audit_filter_orders(population_df, {"a": population_df}, orders=[order])


def write_corpus(corpus_dir, texts, labels):
    langs = [["en", None, "", "fr"][n % 4] for n in range(len(texts))]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": langs,
        "words": langs,
    }
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "words": pa.string(),
    }
    pq.write_table(
        pa.table(columns, pa.schema(dtypes)), corpus_dir / "documents.parquet"
    )
    schema = pa.schema(dict.fromkeys(["doc_id", "quality", "toxic"], pa.int64()))
    rows = [dict(zip(schema.names, row)) for row in labels]
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_job_handles_texts_at_filter_thresholds(spark, tmp_path):
    distinct_words = [f"w{n}" for n in range(100)]
    texts = [
        distinct_words,
        distinct_words[:99],
        distinct_words[:80] + ["w0"] * 20,
        distinct_words[:79] + ["w0"] * 21,
    ]
    texts = [
        *map(" ".join, texts),
        "Abcdefghi🙂",
        "ABcdefghij",
        "É" * 9,
        "a|b",
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(generate_words(1, 50_000)), *texts[:3]]
    labels = [(n, [1, 0, None][n % 3], [None, 1][n % 2]) for n in range(2, 30)]
    corpus_dir = write_corpus(tmp_path, texts, labels)
    result = jobs.filter_interactions(spark, corpus_dir)
    rows = collect_rows(result)
    assert_rows_equal(
        rows, run_corpus_sql(corpus_dir, jobs.FILTER_INTERACTIONS_SQL), result.columns
    )
    failure_counts = Counter()
    for row in rows:
        failure_counts[row["filter_order"][0]] += (
            row["removed"] / 24 * (row["step"] == 1)
        )
    assert failure_counts == pytest.approx({"A": 13, "B": 2, "C": 1, "D": 2, "E": 4})


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.filter_interactions(spark, write_corpus(tmp_path, [], [])).collect() == []
    )


def test_job_matches_reference_sql(spark, sample_tables):
    result = jobs.filter_interactions(spark, sample_tables)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    expected = run_corpus_sql(sample_tables, jobs.FILTER_INTERACTIONS_SQL)
    assert list(expected[0]) == result.columns
    assert_rows_equal(collect_rows(result), expected, result.columns)
