"""Strict parsing, canonical serialization and schema validation for JSON tool call arguments."""

import json
import operator
import re
from collections.abc import Iterator, Mapping

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema constraint keyword to the type it applies to and its predicate.
_CONSTRAINT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_strict_json(text: str) -> object:
    """Parse JSON, normalizing integral floats such as ``2.0`` to ``2``.

    Raises ``ValueError`` for malformed JSON and for input with no canonical form: duplicate keys,
    non-finite numbers, unpaired surrogates and excessive nesting.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_build_object, parse_float=_parse_number
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical(value: object) -> str:
    """Serialize to compact JSON with keys sorted by code point and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if a schema uses keywords or types unsupported by ``iter_violations``."""
    if isinstance(schema, bool):
        return
    unsupported = (
        schema.keys()
        - _CONSTRAINT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    )
    if unsupported := unsupported | (set(_get_type_names(schema)) - _TYPES.keys()):
        raise ValueError(f"unsupported in a tool's schema: {sorted(unsupported)}")
    subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def iter_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding ``<path>: <keyword>`` per violation."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}: not allowed"
        return
    if not any(type(value) in _TYPES[name] for name in _get_type_names(schema)):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if "anyOf" in schema and all(
        any(iter_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    for keyword in sorted(schema.keys() & _CONSTRAINT_KEYWORDS.keys()):
        type_name, predicate = _CONSTRAINT_KEYWORDS[keyword]
        if type(value) in _TYPES[type_name] and not predicate(value, schema[keyword]):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for key in sorted(schema.get("required", ()) - value.keys()):
            yield f"{path}.{key}: required"
        for key in sorted(value):
            property_schema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], property_schema, f"{path}.{key}")


def _get_type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_TYPES))
    return [names] if isinstance(names, str) else names


def _build_object(pairs: list[tuple[str, object]]) -> dict:
    if len(value := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return value


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
