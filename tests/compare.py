"""Helpers for comparing results."""

import io
from collections import Counter
from contextlib import redirect_stdout

import duckdb

from threadlake.settings import MAX_GROUP_ROWS_KEY
from threadlake.sources.tables import SCHEMAS


def create_large_table_session(spark):
    """Create a session that disables auto-broadcast and treats groups over five rows as skewed."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_KEY, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_dataframes_equal(actual_df, expected_df):
    assert_rows_equal(
        collect_rows(actual_df), collect_rows(expected_df), expected_df.columns
    )


def assert_rows_equal(actual, expected, columns):
    """Assert that rows are equal as multisets, rounding doubles to ten significant digits."""

    def to_multiset(rows):
        return Counter(
            repr(
                [
                    float(f"{row[c]:.10g}") if type(row[c]) is float else row[c]
                    for c in columns
                ]
            )
            for row in rows
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = sorted(actual - expected)
    missing = sorted(expected - actual)
    if unexpected or missing:
        raise AssertionError(
            f"{columns}\n{len(unexpected)} unexpected: {unexpected[:3]}"
            f"\n{len(missing)} missing: {missing[:3]}"
        )
