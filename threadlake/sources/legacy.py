"""Readers for legacy records: JSON dumps from a document store and CSV files.

Both use legacy field names and have no fixed schema. Each document or record is first read as a
string-to-string map, which avoids type inference and preserves the precision of long ids. It is
then classified as a card, feed answer or comment based only on which fields are present.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.functions.links import canonical_id
from threadlake.functions.times import local_time
from threadlake.sources import csv_records
from threadlake.sources.export_files import LEGACY_HEADER_NAMES
from threadlake.sources.harvest_outputs import get_column_type

# Maps output columns to legacy field names for each record type.
LEGACY_FIELD_NAMES = {
    "card": {**LEGACY_HEADER_NAMES, "agree_count": "Agree", "comment_count": "comment"},
    "feed": {
        "question_id": "question_id",
        "answer_id": "answer_id",
        "title": "question",
        "author_id": "use_id",
        "author_name": "use_name",
        "body": "content",
        "published_at": "created_time",
        "edited_at": "updated_time",
        "agree_count": "agree_count",
        "comment_count": "comment_count",
        "thanks_count": "thanks_count",
    },
    "comment": {
        "answer_id": "answer_id",
        "comment_id": "id",
        "parent_id": "reply_comment_id",
        "author_name": "author",
        "published_at": "created_time",
        "body_raw": "text_raw",
        "like_count": "like_count",
        "dislike_count": "dislike_count",
        "child_comment_count": "child_comment_count",
    },
}
# Fields that are unique to a record type and always present in it, even if null.
_SIGNATURE_FIELDS = {
    "card": ["user_name", "answerRaw"],
    "feed": ["use_id", "content"],
    "comment": ["reply_comment_id", "text_raw"],
}
_COLUMNS = list(
    dict.fromkeys(column for names in LEGACY_FIELD_NAMES.values() for column in names)
)
# Ids and counts may be wrapped in Extended JSON objects. All other values are used as is.
_WRAPPABLE_COLUMNS = [
    name
    for name in _COLUMNS
    if name.endswith("_id") or get_column_type(name) == "BIGINT"
]
_PLAIN_COLUMNS = [name for name in _COLUMNS if name not in _WRAPPABLE_COLUMNS]

# from_json ignores trailing content after the first value, so wrap the line in an array to catch it.
_PARSE_MAPS_SQL = """
    from_json('[' || value || ',{}]', 'ARRAY<MAP<STRING, STRING>>',
              map('allowUnquotedControlChars', 'true', 'allowSingleQuotes', 'false'))"""
# Matches an object id or typed number in Extended JSON.
_EXTENDED_JSON_PATTERN = (
    r'\A\{"\$(?:oid|numberLong|numberInt|numberDouble)":"([^"]*)"\}\z'
)
_OBJECT_ID_SECONDS_PATTERN = r"\A[0-9a-f]{8}(?=[0-9a-f]{16}\z)"
_TIMESTAMP_PATTERN = r"\A[-+]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?\z"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all JSON dumps and CSV files under a folder."""
    documents = read_dump(spark, folder)
    if csv_records.read_lines(spark, folder, "*.csv").inputFiles():
        return documents.unionByName(read_csv_files(spark, folder))
    return documents


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.json`` and ``.jsonl`` files under a folder, with one document per line.

    Returns ``(path, modified, legacy_id, values, content)``; ``values`` is null if parsing fails.
    """
    lines = csv_records.read_lines(spark, folder, "*.{json,jsonl}").where(
        r"value RLIKE r'\S'"
    )
    parsed = lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified",
        "value AS content",
        f"explode(array({_PARSE_MAPS_SQL})) AS maps",
    ).selectExpr("* EXCEPT (maps)", "IF(size(maps) = 2, maps[0], NULL) AS `values`")
    return parsed.withColumn("legacy_id", _unwrap_extended_json(F.col("values")["_id"]))


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.csv`` files under a folder into the same columns as ``read_dump``.

    A record's id is ``<file>#<number>``. Empty cells become null, repeated headers are skipped, and
    the ``.0`` suffix added by spreadsheets is stripped from ids.
    """

    def normalize_cell(name: Column, text: Column) -> Column:
        is_id = name.isin("question_id", "answer_id", "id", "reply_comment_id")
        return F.coalesce(F.when(is_id, canonical_id(text)), F.nullif(text, F.lit("")))

    is_well_formed = F.expr(
        "size(fields) = size(header) AND size(header) = size(array_distinct(header))"
    )
    values = F.map_from_arrays("header", F.zip_with("header", "fields", normalize_cell))
    legacy_id = F.concat_ws("#", csv_records.file_stem("path"), "record_no")
    return (
        csv_records.read_records(spark, folder)
        .where("fields <> header")
        .withColumns({"values": F.when(is_well_formed, values), "legacy_id": legacy_id})
        .selectExpr("path", "modified", "record AS content", "`values`", "legacy_id")
    )


def parse_typed_documents(documents: DataFrame) -> DataFrame:
    """Detect each document's ``source``, cast its columns, and list any errors in ``reasons``.

    Reasons are ``unreadable``, ``unknown_shape``, or the names of columns that failed to cast.
    Only invalid documents keep their raw ``content``. ``collection`` defaults to the file stem.
    ``fetched_at`` is the object id's timestamp, falling back to the file modification time.
    """
    values = F.col("values")
    # Multiple matches concatenate to an unknown type name, so ambiguous documents get a null source.
    matched_types = F.concat_ws(
        ",",
        *(
            F.when(_has_all_fields(fields), record_type)
            for record_type, fields in _SIGNATURE_FIELDS.items()
        ),
    )
    source = F.when(F.col("shapes").isin(*_SIGNATURE_FIELDS), F.col("shapes"))
    raw_values = {
        name: F.col("plain")[index] for index, name in enumerate(_PLAIN_COLUMNS)
    }
    raw_values |= {
        name: F.col("bare")[index] for index, name in enumerate(_WRAPPABLE_COLUMNS)
    }
    typed = (
        documents.withColumn("shapes", matched_types)
        .withColumn("source", source)
        .withColumns(
            {
                "plain": _lookup_legacy_values(_PLAIN_COLUMNS),
                "bare": F.transform(
                    _lookup_legacy_values(_WRAPPABLE_COLUMNS), _unwrap_extended_json
                ),
            }
        )
        .withColumns(
            {name: _try_cast_column(name, raw_values[name]) for name in _COLUMNS}
        )
    )

    cast_errors = (
        F.when(F.isnull(name) & F.isnotnull(raw_values[name]), name)
        for name in sorted(_COLUMNS)
        if get_column_type(name) != "STRING"
    )
    reasons = (
        F.when(values.isNull(), F.lit(["unreadable"]))
        .when(F.isnull("source"), F.lit(["unknown_shape"]))
        .otherwise(F.array_compact(F.array(*cast_errors)))
    )
    object_id_seconds = F.conv(
        F.regexp_substr("legacy_id", F.lit(_OBJECT_ID_SECONDS_PATTERN)), 16, 10
    ).cast("long")
    kind_sql = """
        CASE WHEN is_article IS NULL AND answer_url IS NULL THEN 'question'
             WHEN title IS NULL THEN 'search' ELSE 'topic' END"""
    return (
        typed.withColumn("reasons", reasons)
        .withColumn(
            "collection",
            F.coalesce(values["collection"], csv_records.file_stem("path")),
        )
        .withColumn("kind", F.expr(kind_sql))
        .select(
            *(
                "source",
                "legacy_id",
                "collection",
                "kind",
                *_COLUMNS,
                "path",
                "reasons",
            ),
            F.expr(
                "IF(kind = 'question', nvl(question_id, collection), collection) AS subject_id"
            ),
            local_time(F.coalesce(object_id_seconds, F.unix_seconds("modified"))).alias(
                "fetched_at"
            ),
            F.expr("IF(size(reasons) > 0, content, NULL) AS content"),
        )
    )


def _has_all_fields(fields: list[str]) -> Column:
    return reduce(and_, (F.map_contains_key("values", field) for field in fields))


def _lookup_legacy_values(columns: list[str]) -> Column:
    """Look up ``columns`` by the record type's legacy field names; unmapped columns are null.

    A separate lookup per column and type would make the generated method too long for the JVM to compile.
    """
    legacy_names = (
        F.when(
            F.col("source") == record_type,
            F.lit([fields.get(column) for column in columns]),
        )
        for record_type, fields in LEGACY_FIELD_NAMES.items()
    )
    return F.transform(F.coalesce(*legacy_names), lambda name: F.col("values")[name])


def _try_cast_column(column: str, text: Column) -> Column:
    data_type = get_column_type(column)
    if data_type == "STRING":
        return text
    valid_text_by_type = {
        "BIGINT": F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0*)?\z", 1),
        "BOOLEAN": F.regexp_extract(text, r"(?i)\A(?:true|false)\z", 0),
        "TIMESTAMP_NTZ": F.regexp_extract(text, _TIMESTAMP_PATTERN, 0),
    }
    return valid_text_by_type[data_type].try_cast(data_type)


def _unwrap_extended_json(text: Column) -> Column:
    return F.when(
        text.startswith("{"), F.regexp_replace(text, _EXTENDED_JSON_PATTERN, "$1")
    ).otherwise(text)
