"""Join and grouping helpers for data with skewed keys.

Adaptive query execution does not split a skewed join whose other side was just aggregated on the
join key, as in most joins here, and it never splits a window or a ``collect_list``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.settings import get_max_group_rows
from threadlake.sources.scratch import stage
from threadlake.sources.sizes import fits_broadcast, is_simple_scan

# Caps the number of broadcast hot keys. Any key beyond the cap has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 10_000


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``table`` with few rows per key.

    Salting is skipped if either side is small enough to broadcast. Otherwise, rows with a hot or
    null join key are salted with the hash of ``salt_by``, and only the ``table`` rows for hot keys
    are replicated across salts. The salt is deterministic, so task retries are safe. ``how`` is
    ``inner``, ``left``, ``semi`` or ``anti``.

    ``df`` is computed once. Hot keys come from ``key_counts``, which has one row per key with an
    approximate ``count``. If omitted, ``df`` is staged (unless it is a simple scan) and counted.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    on = list(on)
    if fits_broadcast(table):
        return df.join(F.broadcast(table), on, how)
    if fits_broadcast(df):
        return df.join(table, on, how)
    if key_counts is None:
        df = df if is_simple_scan(df) else stage(df)
        key_counts = df.groupBy(*on).count()
    max_group_rows = get_max_group_rows(df.sparkSession)
    num_salts_sql = f"CAST(least(ceil(count / {max_group_rows}), {_MAX_SALTS}) AS INT)"
    hot_keys = F.broadcast(
        key_counts.where(f"count > {max_group_rows}")
        .orderBy(F.desc("count"), *on)
        .limit(_MAX_HOT_KEYS)
        .select(*on, F.expr(num_salts_sql).alias("_salts"))
    )
    has_null_key_sql = " OR ".join(f"{key} IS NULL" for key in on)
    salt_sql = f"pmod(hash({', '.join(salt_by)}), coalesce(_salts, IF({has_null_key_sql}, {_MAX_SALTS}, 1)))"
    salted = (
        df.join(hot_keys, on, "left")
        .withColumn("_salt", F.expr(salt_sql))
        .drop("_salts")
    )
    replicated = (
        table.join(hot_keys, on, "left")
        .withColumn("_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))"))
        .drop("_salts")
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def split_oversized_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    This triggers a count by key, so ``df`` should be materialized or cheap to recompute.
    Keys must not be null.
    """
    oversized_keys = _find_oversized_keys(df, keys).select(*keys)
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = stage(oversized_keys)
    if oversized_keys.count() <= _MAX_HOT_KEYS:
        oversized_keys = F.broadcast(oversized_keys)
    return df.join(oversized_keys, list(keys), "anti"), df.join(
        oversized_keys, list(keys), "semi"
    )


def _find_oversized_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .count()
        .where(f"count > {get_max_group_rows(df.sparkSession)}")
    )
