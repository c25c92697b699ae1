"""Extract strictly typed values from VARIANT columns.

Spark's casts are lenient: ``"12"`` becomes 12 and ``12`` becomes "12". A type mismatch indicates
schema drift on the source site, so these expressions return null instead of coercing the value.
"""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class JsonType:
    """The Spark type of a JSON value and a SQL predicate that checks ``{value}`` has that type."""

    spark_type: str
    condition: str

    def read(self, variant_expr: str) -> str:
        """Return SQL that casts a VARIANT expression to this type; null if null or mismatched."""
        return f"IF({self.condition.format(value=variant_expr)}, CAST({variant_expr} AS {self.spark_type}), NULL)"


def build_struct_schema(paths: Iterable[str]) -> str:
    """Return the DDL for a nested struct with a VARIANT field at each dotted path."""
    subpaths_by_key = {}
    for path in paths:
        key, _, rest = path.partition(".")
        subpaths_by_key.setdefault(key, []).append(rest)
    fields = (
        f"{key}: {build_struct_schema(subpaths) if all(subpaths) else 'VARIANT'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"STRUCT<{', '.join(fields)}>"


_IS_BIGINT = "schema_of_variant({value}) = 'BIGINT'"
# An integer that overflows 64 bits is parsed as a decimal with precision 19 to 38.
_IS_LARGE_INTEGER = "schema_of_variant({value}) RLIKE '^DECIMAL[(](19|[23][0-9]),0'"

TEXT = JsonType("STRING", "schema_of_variant({value}) = 'STRING'")
BOOLEAN = JsonType("BOOLEAN", "schema_of_variant({value}) = 'BOOLEAN'")
COUNT = JsonType("BIGINT", _IS_BIGINT)
ID = JsonType(
    "STRING",
    "schema_of_variant({value}) IN ('STRING', 'BIGINT') OR " + _IS_LARGE_INTEGER,
)
EPOCH = JsonType(
    "BIGINT", _IS_BIGINT + " AND try_cast({value} AS BIGINT) BETWEEN 0 AND 4294967296"
)
