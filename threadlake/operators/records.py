"""Schema-agnostic operators to filter, deduplicate, union and update stored records."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns added by the store. Sorting by them puts a record's snapshots in chronological order.
METADATA_COLUMNS = ("stored_at", "record_id")
# Where a record was ingested from. These columns are not part of its identity.
_LINEAGE_COLUMNS = ("capture_id", "pos", "run_id", "page_no")

Filter = Column | str | Mapping[str, object] | None


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_columns_sql = ", ".join(name for name in df.columns if name not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order_by)})) AS _row"
    )
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*")


def current(records: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the given columns of the latest stored snapshot of each non-null ``key``."""
    output_columns = columns if key in columns else (key, *columns)
    snapshots = records.where(f"{key} IS NOT NULL").select(
        *dict.fromkeys([*output_columns, *METADATA_COLUMNS])
    )
    return get_latest_records(snapshots, [key]).select(*output_columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so a hot key
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def filter_records(records: DataFrame, where: Filter = None) -> DataFrame:
    """Filter by a Column, a SQL predicate or a dict of required values. None keeps all rows."""
    if isinstance(where, Mapping):
        conditions = (F.col(name).eqNullSafe(value) for name, value in where.items())
        return reduce(lambda df, condition: df.where(condition), conditions, records)
    return records if where is None else records.where(where)


def deduplicate_records(records: DataFrame, keep_id: bool = False) -> DataFrame:
    """Drop metadata and lineage columns, then deduplicate. With ``keep_id``, this is a no-op."""
    return (
        records
        if keep_id
        else records.drop(*METADATA_COLUMNS, *_LINEAGE_COLUMNS).distinct()
    )


def collapse_copies(records: DataFrame) -> DataFrame:
    """Deduplicate on non-metadata columns, keeping the earliest record and counting ``copies``.

    Existing counts are summed, so the operation is idempotent.
    """
    content_columns = [
        name for name in records.columns if name not in (*METADATA_COLUMNS, "copies")
    ]
    copy_count = F.sum("copies") if "copies" in records.columns else F.count("*")
    return (
        records.groupBy(*content_columns)
        .agg(
            F.min(F.struct(*METADATA_COLUMNS)).alias("_first"),
            copy_count.alias("copies"),
        )
        .select("_first.record_id", "_first.stored_at", *content_columns, "copies")
    )


def union_records(**sources: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null and adding a ``source`` label."""
    labeled_dfs = (
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def get_latest_updates(updates: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest non-null update per record for each of ``fields``."""
    valid_updates = updates.where(
        F.col("field_name").isin(*fields) & F.col("new_value").isNotNull()
    )
    return get_latest_records(
        valid_updates, ["record_id", "field_name"], ["issued_at", "update_id"]
    )


def get_pending_updates(updates: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Return the updates that are newer than any already applied to the same record and field."""
    is_superseded_sql = """
        old.record_id = record_id AND old.field_name = field_name
        AND (old.issued_at, old.update_id) >= (issued_at, update_id)"""
    return updates.join(
        applied_updates.selectExpr("struct(*) AS old"),
        F.expr(is_superseded_sql),
        "anti",
    )


def apply_updates(
    records: DataFrame, updates: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Apply the latest non-null update for each of ``fields``, adding any missing columns.

    Updates with no matching record are ignored. ``fields_set`` counts the updated fields.
    """
    changes = (
        get_latest_updates(updates, fields)
        .groupBy("record_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(field_name, new_value))) AS _changes"
            )
        )
    )
    old_values = {
        name: F.col(name) if name in records.columns else F.lit(None) for name in fields
    }
    new_values = {
        name: F.coalesce(F.try_element_at("_changes", F.lit(name)), old_values[name])
        for name in old_values
    }
    return (
        records.join(changes, "record_id", "left")
        .withColumns(
            {
                **new_values,
                "fields_set": F.expr("IF(_changes IS NULL, 0, size(_changes))"),
            }
        )
        .drop("_changes")
    )
