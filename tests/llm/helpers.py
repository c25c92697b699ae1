"""Synthetic corpora and reference implementations of logic shared by several operators."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  they'll've ''s 'S\n\n  x y　  z \x1c\x85 12٣4",
    "naïve café 日本語のテキスト 🙂🙂 é \x00 <|endoftext|>  ",
    "a" * 20_001,
]
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, sentences=12):
    rng = random.Random(seed)
    lines = []
    for _ in range(sentences):
        words = generate_words(rng.random(), 8) + rng.sample(
            "the of and to in is that for".split(), 4
        )
        rng.shuffle(words)
        lines.append(" ".join(words).capitalize() + ".")
    return " ".join(lines)


def create_df(spark, rows, schema, *conflicting_columns):
    """Create a two-partition DataFrame with extra columns to test for column name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(2)
    return df.selectExpr(
        "*", *(f"map('extra', 1) AS {name}" for name in conflicting_columns)
    )


def create_documents_df(spark, rows, *conflicting_columns):
    return create_df(spark, rows, "doc_id BIGINT, text STRING", *conflicting_columns)


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_sliced_array(texts):
    """Return an Arrow array with a nonzero offset, like the sliced chunks that tasks process."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
