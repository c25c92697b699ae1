import hashlib
from collections import Counter

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.helpers import create_df, prose

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    texts = dict(enumerate(map(prose, range(60))))
    # The email address and the low-quality texts are synthetic test data.
    texts[60] = prose(60) + " Write to jane [at] example [dot] com."
    texts[61], texts[None] = prose(61, 2000), prose(62)
    duplicates = {70: texts[1], 71: texts[2] + " The end."}
    low_quality = {
        80: prose(80).upper().replace(" ", "!!! "),
        81: "buy " * 200,
        82: None,
        83: "",
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in (texts | duplicates | low_quality).items()
    ]
    docs_df = create_df(spark, [*rows, rows[3]], SCHEMA, "size", "kept", "ids")
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        run_stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = collect_rows(docs_df)

    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in outputs.items()
    }
    assert id_counts["quality"] == Counter([*texts, *duplicates, 3])
    assert id_counts["near_dedup"] == id_counts["pii"] == Counter(list(texts))
    assert (
        set(id_counts["mix"].values()) <= {1, 2}
        and id_counts["mix"] == id_counts["bpe"] != id_counts["pii"]
    )
    texts[60] = prose(60) + " Write to <EMAIL>."
    assert all(row["n_chars"] == len(texts[row["doc_id"]]) for row in outputs["pii"])
    for row in outputs["bpe"]:
        text = texts[row["doc_id"]]
        assert row["n_tokens"] == len(encode(text))
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
