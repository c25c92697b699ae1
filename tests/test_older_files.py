"""Tests for reading large CSV exports and legacy collection dumps. All files are synthetic."""

import csv
import io
import json
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_TEXTS
from tests.builders import page_url
from tests.compare import get_query_plan, collect_rows
from tests.expected import get_expected_columns
from threadlake.plans import comment_reports, exchange
from threadlake.sources import csv_records, legacy, versions

CSV_CELLS = [text or "" for text in EDGE_CASE_TEXTS] + [
    '"',
    '"\n"',
    "\n\n",
    'x,"y"\nFalse,1,2\n' * 40,
]


def to_csv(rows, line_terminator="\n"):
    lines = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "\N{BYTE ORDER MARK}" + "".join(lines)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.fixture
def splitting(any_spark):
    """Return a session that reads files in input splits of a few kilobytes."""
    session = any_spark.newSession()
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.threadlake.groupRows"):
        session.conf.set(key, any_spark.conf.get(key, "100000"))
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


def test_csv_records_are_parsed_across_split_boundaries(splitting, tmp_path):
    rng, expected = random.Random(0), []
    for name, line_terminator in (("a.csv", "\n"), ("b.csv", "\r\n")):
        rows = [rng.choices(CSV_CELLS, k=rng.choice([0, 2, 3, 3])) for _ in range(500)]
        write(
            tmp_path / name,
            to_csv([[], ["x", "y", name], *rows], line_terminator).rstrip(
                line_terminator
            ),
        )
        expected += [(name, n, row) for n, row in enumerate(filter(None, rows), 1)]
    write(tmp_path / "empty.csv", "")
    write(tmp_path / "only a header.csv", "x,y")
    lines_df = csv_records.read_lines(splitting, str(tmp_path), "a.csv")
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 8

    records_df = csv_records.read_records(splitting, str(tmp_path), chunk_bytes=200)
    actual = [
        (row["header"][2], row["record_no"], row["fields"])
        for row in collect_rows(records_df)
    ]
    assert sorted(actual) == expected


def test_unterminated_quote_keeps_record_size_bounded(spark, tmp_path):
    unterminated_text = '2,"open\n' + "3,more\n" * 500
    write(tmp_path / "a.csv", "x,y\n1,fine\n" + unterminated_text)
    rows = collect_rows(
        csv_records.read_records(spark, str(tmp_path), 100, max_record_bytes=1000)
    )
    assert [row["fields"] for row in rows if row["fields"]] == [["1", "fine"]]
    fragment_sizes = [len(row["record"]) for row in rows if not row["fields"]]
    assert max(fragment_sizes) < 200 and sum(fragment_sizes) == len(unterminated_text)


def test_seeds_are_counted_across_splits_of_large_exports(splitting, site, tmp_path):
    body = "a line\nFalse,666,666\n" * 30
    valid_rows = [("False", f"{n % 2 + 1}.0", str(n), body) for n in range(40)]
    edge_case_rows = [
        ("TRUE", "3", "", ""),
        ("", "4", "1e+16", ""),
        ("false", "nan", f" {10**30} ", ""),
    ]
    text = to_csv(
        [
            ("zhuanlna", "question_id", "answer_id", "answerRaw"),
            *edge_case_rows,
            ["x"],
            *valid_rows,
        ]
    )
    for name in ("search/K++ 50%.csv", "search/coded.csv", "topic/9.csv"):
        write(tmp_path / "exports" / name, text)
    subjects_df = splitting.sql("SELECT 'coded' AS file_stem, '../a/b' AS subject_id")
    subjects_df.write.parquet(f"{tmp_path}/exports/search/subjects.parquet")

    output_dir = f"{tmp_path}/out"
    seeds_df = exchange.seed_crawls_from_large_exports(
        splitting, site.write(tmp_path), output_dir
    )
    assert seeds_df.dtypes == get_expected_columns("seed_crawls_from_large_exports")
    question_seeds = [
        ("search", subject, seed, 20, first_record_no, page_url("feed", seed))
        for subject in ("K++ 50%", "../a/b")
        for seed, first_record_no in (("1", 5), ("2", 6))
    ]
    answer_seeds = [
        ("topic", "9", str(seed), 1, first_record_no, page_url("root_comment", seed))
        for seed, first_record_no in [(10**30, 3), *((n, n + 5) for n in range(40))]
    ]
    assert sorted(seeds_df.collect()) == sorted(question_seeds + answer_seeds)
    [rejected_row] = versions.read_latest(
        splitting, f"{output_dir}/topic/unread_exports"
    ).collect()
    assert (rejected_row.record_no, rejected_row.reason) == (4, "wrong_width")


def test_missing_exports_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="search"):
        exchange.seed_crawls_from_large_exports(spark, str(tmp_path))


CARD = {
    "user_url": "/u",
    "user_name": "甲",
    "answerRaw": "",
    "question_id": "1",
    "answer_id": "2",
}
ANSWER = {
    "use_id": "0",
    "question": "题",
    "content": " a\r\n😀",
    "answer_id": 10**30 + 1,
}
COMMENT = {
    "id": "5",
    "reply_comment_id": "0",
    "answer_id": "2",
    "text_raw": '{"$oid":"x"}',
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("legacy")
    documents = {
        "question": CARD | {"Agree": "17000", "comment": "3"},
        "search": CARD | {"zhuanlna": True, "answer_url": "//x", "collection": ""},
        "topic": CARD
        | {"zhuanlna": False, "answer_url": "//x", "title": "", "user_name": None},
        "feed": ANSWER
        | {"created_time": "2023-03-12 02:30:00", "agree_count": 2**63 - 1},
        "mistyped": ANSWER | {"thanks_count": "many", "updated_time": "2023"},
        "both": CARD | COMMENT,
        "neither": {"note": 1},
    }
    lines = [json.dumps({"_id": name, **fields}) for name, fields in documents.items()]
    extended_json_fields = {
        "_id": {"$oid": "640cc8a8" + "0" * 16},
        "like_count": {"$numberLong": "7"},
    }
    lines += [
        json.dumps(COMMENT | extended_json_fields),
        "",
        lines[0][:-5],
        lines[0] + " more",
        "[1]",
        "null",
    ]
    write(base_dir / "dump/db/三月 1.json", "\r\n".join([*lines, lines[3]]))
    header = [
        "answer_id",
        "id",
        "reply_comment_id",
        "text_raw",
        "like_count",
        "created_time",
    ]
    rows = [["2.0", "6", "5.0", 'a\n"b"', "1.0", ""], header, ["short"]]
    write(base_dir / "dump/Comments_2.csv", to_csv([header, *rows]))
    write(base_dir / "dump/1_API.csv", to_csv([ANSWER, ANSWER.values()], "\r\n"))
    return (
        exchange.import_legacy_collections(spark, str(base_dir), f"{base_dir}/out"),
        f"{base_dir}/out",
    )


def test_import_classifies_documents_and_preserves_values(imported):
    result_df, _ = imported
    assert result_df.dtypes == get_expected_columns("import_legacy_collections")
    rows = collect_rows(result_df)
    rows_by_id = {
        row["legacy_id"]: {k: v for k, v in row.items() if v is not None}
        for row in rows
    }
    assert len(rows) == len(rows_by_id) + 1 == 8
    card = {
        "source": "card",
        "author_url": "/u",
        "body": "",
        "question_id": "1",
        "answer_id": "2",
    }
    answer = {
        "source": "feed",
        "title": "题",
        "body": " a\r\n😀",
        "answer_id": str(10**30 + 1),
    }
    expected = {
        "question": card
        | {"collection": "三月 1", "agree_count": 17000, "comment_count": 3},
        "search": card | {"collection": "", "is_article": True, "author_name": "甲"},
        "topic": card | {"is_article": False, "title": ""},
        "feed": answer
        | {"published_at": datetime(2023, 3, 12, 2, 30), "agree_count": 2**63 - 1},
        "1_API#1": answer | {"collection": "1_API", "author_id": "0"},
        "640cc8a8"
        + "0" * 16: {"source": "comment", "like_count": 7, "body_raw": '{"$oid":"x"}'},
        "Comments_2#1": {
            "answer_id": "2",
            "parent_id": "5",
            "body_raw": 'a\n"b"',
            "like_count": 1,
        },
    }
    for legacy_id, values in expected.items():
        assert values.items() <= rows_by_id[legacy_id].items()


def test_invalid_documents_are_quarantined_verbatim(spark, imported):
    quarantined_rows = spark.read.parquet(f"{imported[1]}/quarantine").collect()
    reasons = sorted(",".join(row.reasons) for row in quarantined_rows)
    assert reasons == [
        "edited_at,thanks_count",
        *["unknown_shape"] * 2,
        *["unreadable"] * 5,
    ]
    assert {"[1]\r", "short"} <= {row.content for row in quarantined_rows}


def test_imported_collections_work_with_downstream_jobs(spark, imported):
    cards = spark.read.parquet(f"{imported[1]}/card_records.parquet").collect()
    assert all(card.kind == card.legacy_id for card in cards)
    threads_df = comment_reports.comment_threads(spark, imported[1])
    assert dict(threads_df.select("comment_id", "role").collect()) == {
        "5": "root",
        "6": "reply",
    }
    comments_df = spark.read.parquet(f"{imported[1]}/comment_records.parquet")
    assert comments_df.where("comment_id = '5'").first().stored_at == datetime(
        2023, 3, 12, 2, 30
    )


def test_quarantine_filter_is_pushed_down_to_parquet_scan(spark, tmp_path, monkeypatch):
    written_dfs = {}

    def spy_parquet(writer, path, original_parquet=DataFrameWriter.parquet):
        written_dfs[path] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    write(tmp_path / "dump/cards.json", json.dumps(CARD))
    assert (
        exchange.import_legacy_collections(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).count()
        == 1
    )
    plan = get_query_plan(written_dfs[f"{tmp_path}/out/quarantine"])
    assert re.search(r"PushedFilters: .*EqualTo\(target,quarantine\)", plan)
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert quarantined_df.isEmpty() and quarantined_df.columns == [
        "path",
        "legacy_id",
        "reasons",
        "content",
    ]


def test_null_duplicate_and_empty_documents_each_route_to_one_output(spark, tmp_path):
    null_doc = dict.fromkeys([*COMMENT, "_id", "collection"])
    duplicate_doc = CARD | {"_id": "1"}
    documents = [
        null_doc,
        duplicate_doc,
        duplicate_doc,
        duplicate_doc | {"Agree": ""},
        {},
    ]
    write(tmp_path / "dump/odd.json", "\n".join(map(json.dumps, documents)))
    result_df = exchange.import_legacy_collections(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    imported_rows = sorted(result_df["source", "legacy_id", "collection"].collect())
    assert imported_rows == [("card", "1", "odd")] * 2 + [("comment", None, "odd")]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/out/quarantine")[
        "reasons", "legacy_id"
    ].collect()
    assert sorted(quarantined_rows) == [
        (["agree_count"], "1"),
        (["unknown_shape"], None),
    ]


def test_schema_detection_runs_once_and_codegen_stays_under_jit_limit(
    spark, tmp_path, capsys
):
    write(tmp_path / "cards.json", json.dumps(CARD))
    typed_df = legacy.parse_typed_documents(legacy.read_dump(spark, str(tmp_path)))
    assert get_query_plan(typed_df).count("THEN card END") == 1
    typed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < min(map(int, method_sizes)) and max(map(int, method_sizes)) < 8000


def test_ignores_fields_outside_detected_schema_and_keeps_first_duplicate_key(
    spark, tmp_path
):
    object_id = {"$oid": "x"}
    object_id_json = '{"$oid":"x"}'
    documents = {
        "foreign": COMMENT
        | {"id": object_id, "author": object_id, "content": "t", "Agree": "many"},
        "nulls": dict.fromkeys(ANSWER),
        "flag": CARD | {"zhuanlna": {"$oid": "true"}},
        "all": CARD | ANSWER | COMMENT,
        "half": {"user_name": "甲", "content": ""},
    }
    lines = [json.dumps({"_id": name, **fields}) for name, fields in documents.items()]
    lines.append('{"_id": "twice", "id": "", ' + json.dumps(COMMENT)[1:])
    write(tmp_path / "odd.json", "\n".join(lines))
    typed_df = legacy.parse_typed_documents(legacy.read_dump(spark, str(tmp_path)))
    rows = typed_df[
        "legacy_id", "source", "comment_id", "author_name", "body", "reasons"
    ].collect()
    assert {row[0]: row[1:] for row in rows} == {
        "foreign": ("comment", "x", object_id_json, None, []),
        "nulls": ("feed", None, None, None, []),
        "flag": ("card", None, "甲", "", ["is_article"]),
        "all": (None, None, None, None, ["unknown_shape"]),
        "half": (None, None, None, None, ["unknown_shape"]),
        "twice": ("comment", "", None, None, []),
    }
