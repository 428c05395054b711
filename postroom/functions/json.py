"""Strict JSON parsing for input of any size, built on Spark's variant type.

``from_json`` cannot validate: it treats null as missing, coerces numbers to strings and accepts single
quotes. The variant parser can, but it also rejects very long strings, keys and numbers, and deep nesting.
Only long inputs that it rejects fall back to a Python parser.
"""

import json
import re
import sys
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from postroom.functions.hints import with_pushdown_barrier

# Inputs shorter than this cannot hit any of the variant parser's limits.
MIN_PARSER_LIMIT = 1000

_ESCAPED_PAIR_OR_BACKSLASH = r"\\(?:u[dD][89abAB]..\\u[dD][c-fC-F]..|\\)"
_ESCAPED_SURROGATE = r"\\u[dD][89a-fA-F]"
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
_FALLBACK_SCHEMA = (
    "struct<type: string, types: map<string, string>, texts: map<string, string>>"
)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _RawNumber(str):
    """A JSON number of any length, stored as its source text."""


_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(fields := dict(pairs)) < len(pairs):
        raise ValueError("A key is repeated.")
    return fields


def _load_top_level(text: str) -> object:
    """Parse the top-level value, validating and emptying nested arrays and objects one by one to avoid recursion."""
    number_hooks = {
        "parse_int": _RawNumber,
        "parse_float": _RawNumber,
        "parse_constant": int,
    }
    decode = json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys, **number_hooks
    ).decode
    stack, offset = [[]], 0
    for match in _STRING_OR_BRACKET.finditer(text):
        if match[1]:
            stack[-1].append(text[offset : match.start()])
            stack.append([])
            offset = match.start()
        elif match[2] and len(stack) > 2:
            nested_value = decode("".join(stack.pop()) + text[offset : match.end()])
            stack[-1].append("{}" if isinstance(nested_value, dict) else "[]")
            offset = match.end()
    if len(stack) > 2:
        raise ValueError("A bracket is not closed.")
    return decode("".join(part for level in stack for part in level) + text[offset:])


def _describe_json(text: str) -> dict | None:
    try:
        value = _load_top_level(text)
    except ValueError:
        return None
    fields = value if isinstance(value, dict) else {}
    return {
        "type": _TYPE_NAMES[type(value)],
        "types": {key: _TYPE_NAMES[type(field)] for key, field in fields.items()},
        "texts": {
            key: field for key, field in fields.items() if isinstance(field, str)
        },
    }


def _parse_with_fallback(texts: pa.Array) -> pa.Array:
    map_type = pa.map_(pa.string(), pa.string())
    not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    results = [_describe_json(text) for text in texts.drop_null().to_pylist()]
    results = pa.array(
        results, pa.struct({"type": pa.string(), "types": map_type, "texts": map_type})
    )
    return results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))


def _parse(text: Column) -> Column:
    """Parse the text into a variant array of its values, or null if parsing fails.

    The parser ignores trailing content after the first value. Wrapping the text in brackets forces it to
    continue, unless the trailing content closes the bracket. Parsing it in braces too catches that case.
    """
    in_braces = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    in_brackets = try_parse_json(concat(lit("["), text, lit("]")))
    return when(~text.contains("]") | in_braces.isNotNull(), in_brackets)


def _has_lone_surrogate(text: Column) -> Column:
    """Check for an unpaired surrogate escape, an invalid character that the parser would replace with '?'."""
    has_unpaired = regexp_replace(text, _ESCAPED_PAIR_OR_BACKSLASH, " ").rlike(
        _ESCAPED_SURROGATE
    )
    return text.contains("\\u") & has_unpaired


def _json_type(value: Column) -> Column:
    type_names = {
        "STRING": "string",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
        "BOOLEAN": "boolean",
    }
    type_map = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    name = coalesce(
        type_map[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )
    return when(value.isNotNull(), name)


@dataclass(frozen=True)
class StrictJson:
    """Expressions to validate and query a JSON string column. Add the columns from ``steps`` first, in order."""

    column: str

    def steps(self) -> dict[str, Column]:
        text = col(self.column)
        parsed = col("_parsed")
        may_exceed_limit = (
            parsed.isNull()
            & (octet_length(text) > MIN_PARSER_LIMIT)
            & ~_has_lone_surrogate(text)
        )
        return {
            "_parsed": with_pushdown_barrier(
                when(~_has_lone_surrogate(text), _parse(text))
            ),
            "_reread": arrow_udf(_parse_with_fallback, _FALLBACK_SCHEMA)(
                when(may_exceed_limit, make_valid_utf8(text))
            ),
            "_fields": with_pushdown_barrier(self._only_value("map<string,variant>")),
        }

    def is_valid(self) -> Column:
        """Check whether the text is exactly one JSON value."""
        return self._only_value("variant").isNotNull() | col("_reread").isNotNull()

    def is_object(self) -> Column:
        return col("_fields").isNotNull() | col("_reread.type").eqNullSafe("object")

    def has(self, key: str) -> Column:
        """Check whether the object has this top-level key, even if its value is null."""
        return col("_fields")[key].isNotNull() | col("_reread.types")[key].isNotNull()

    def holds_text(
        self, key: str, or_null: bool = False, or_absent: bool = False
    ) -> Column:
        type_matches = schema_of_variant(col("_fields")[key]).isin(
            ["STRING", "VOID"][: 1 + or_null]
        )
        return coalesce(
            type_matches,
            col("_reread.types")[key].isin(["string", "null"][: 1 + or_null]),
            lit(or_absent),
        )

    def text(self, key: str) -> Column:
        """Return the value of a field that is expected to be a string or null."""
        return coalesce(col("_fields")[key].cast("string"), col("_reread.texts")[key])

    def integer(self, key: str) -> Column:
        """Return the field's value if it is a 64-bit integer without a fraction or exponent, otherwise null."""
        field = col("_fields")[key]
        raw_text = col("_reread.texts")[key]
        fallback = when(
            (col("_reread.types")[key] == "number") & ~raw_text.rlike("[.eE]"),
            raw_text.try_cast("bigint"),
        )
        return when(
            schema_of_variant(field) == "BIGINT", field.try_cast("bigint")
        ).otherwise(fallback)

    def key_types(self) -> Column:
        """Return a map from each top-level key to the JSON type of its value."""
        return coalesce(
            transform_values("_fields", lambda _, value: _json_type(value)),
            "_reread.types",
        )

    def _only_value(self, target_type: str) -> Column:
        is_single_value = try_variant_get("_parsed", "$[1]", "variant").isNull()
        return when(is_single_value, try_variant_get("_parsed", "$[0]", target_type))
