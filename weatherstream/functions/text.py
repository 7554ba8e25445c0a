"""Validation and parsing of plain text."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    try_validate_utf8,
    when,
)

_CSV_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def decode_utf8(value: Column) -> Column:
    """Decode a binary or string column as UTF-8, returning null if it is invalid."""
    return try_validate_utf8(value.cast("string"))


def exceeds_limits(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any of the named columns exceeds its maximum length in code points."""
    return reduce(
        operator.or_, [length(name) > limit for name, limit in max_lengths.items()]
    )


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into unquoted fields; null if it is malformed or has the wrong field count.

    `from_csv` silently repairs malformed quoting, so lines containing quotes are validated
    against the CSV grammar here.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    split_fields = split(line, ",")
    terminated_line = concat(line, lit(","))
    is_valid = terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD}),){{{num_fields}}}\z")
    parsed_fields = transform(
        regexp_extract_all(terminated_line, lit(rf"\G({_CSV_FIELD}),"), 1), unquote
    )
    return when(
        ~line.contains('"'), when(size(split_fields) == num_fields, split_fields)
    ).when(is_valid, parsed_fields)
