"""Strict parsing and lightweight editing of JSON strings."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_filter,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    when,
)

from weatherstream.functions.evaluation import let
from weatherstream.schemas import Columns, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_CONTENT = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+'
)
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![-+.\deE])"

# JSON values treated as empty: {}, [], null, "", false and any representation of zero.
_EMPTY_VALUE = rf'\{{{_WHITESPACE}\}}|\[{_WHITESPACE}\]|null|""|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?'

# The field name is random so that input documents cannot spoof it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_object(text: Column, fields: Columns) -> Column:
    """Parse `fields` of a JSON object into a struct; null on invalid JSON or a schema mismatch."""
    return _parse_single_value(
        text,
        struct_of({**fields, _SENTINEL: "boolean"}),
        lambda value: value[_SENTINEL],
    )


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one JSON object."""
    return parse_object(text, {}).isNotNull()


def is_value(text: Column) -> Column:
    """Check whether `text` is exactly one non-null JSON value."""
    return _parse_single_value(
        text, "string", lambda value: value.contains(_SENTINEL)
    ).isNotNull()


def is_empty_document(text: Column) -> Column:
    """Check whether `text` is an empty JSON value: {}, [], null, "", false or zero."""
    return text.rlike(rf"\A{_WHITESPACE}(?:{_EMPTY_VALUE}){_WHITESPACE}\z")


def get_string_field(text: Column, *path: str) -> Column:
    """Return the string at `path` in a JSON object, or null if the value is not a string."""
    data_type = "variant"
    for name in reversed(path[1:]):
        data_type = struct_of({name: data_type})
    value = parse_object(text, {path[0]: data_type})
    for name in path:
        value = value[name]

    def cast_if_string(variant: Column) -> Column:
        return when(schema_of_variant(variant) == "STRING", variant.cast("string"))

    return let(value, cast_if_string)


def set_field(text: Column, name: str, value: Column) -> Column:
    """Set the top-level field `name` to `value` in a non-empty JSON object.

    The field is inserted before the closing brace, preserving every other byte. The object is
    only parsed and reserialised if it already contains the field.
    """
    field_suffix = substr(to_json(struct(value.alias(name))), lit(2))
    other_fields = map_filter(
        from_json(text, "map<string,variant>"), lambda key, _: key != name
    )
    may_have_field = text.contains(name) | text.contains("\\u")
    has_field = may_have_field & array_contains(json_object_keys(text), name)
    without_field = coalesce(when(has_field, to_json(other_fields)), text)
    object_prefix = regexp_replace(without_field, rf"\}}{_WHITESPACE}\z", ",")
    return concat(object_prefix, field_suffix)


def mask_values(text: Column) -> Column:
    """Replace every JSON number with `0` and every string value with `" 0"`, preserving keys.

    Everything from the first malformed token onward is left unchanged, so the masked text is
    valid JSON if and only if the input is.
    """
    keys_and_punctuation = rf'(?:[^"\d-]++|"{_STRING_CONTENT}"{_WHITESPACE}:)*+'
    next_value_pattern = (
        rf'\G({keys_and_punctuation})(?:("){_STRING_CONTENT}(")|{_NUMBER})'
    )
    return regexp_replace(text, next_value_pattern, "$1$2 0$3")


def _parse_single_value(
    text: Column, data_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse `text` as exactly one JSON value of `data_type`, returning null otherwise.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by a sentinel, which must parse as the second element.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} array<{data_type}>, rejected string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_valid = result["rejected"].isNull() & is_sentinel(get(result[_SENTINEL], 1))
        return when(is_valid, get(result[_SENTINEL], 0))

    return let(parsed, extract_if_valid)
