"""Read and parse downloaded city CSV files, each with a header and one city per line."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    get,
    monotonically_increasing_id,
    unix_seconds,
    when,
)

from weatherstream.functions.evaluation import evaluate_once
from weatherstream.functions.text import parse_csv_fields, exceeds_limits
from weatherstream.operators.joins import lookup_join
from weatherstream.operators.running import with_row_numbers
from weatherstream.schemas import CITY_COLUMNS, CITY_MAX_LENGTHS, CITY_LINE_COLUMNS
from weatherstream.scratch import materialise

# Require plain decimal notation: a cast alone would also accept exponents and outer whitespace.
_NUMBER_PATTERNS = {"decimal(9,6)": r"\A[+-]?\d+(\.\d+)?\z", "bigint": r"\A[+-]?\d+\z"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all CSV files under `folder`, with file IDs and line numbers.

    File IDs are assigned in modification time order. A large file is read in several splits,
    whose lines are numbered separately and then offset by the preceding splits' line counts.
    """
    lines = (
        spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .text(folder)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_modification_time").alias("written_at"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line_text"),
        )
    )
    lines = materialise(lines)
    files = lines.select("file_name", "written_at").distinct()
    minute_bucket = floor(unix_seconds("written_at") / 60)
    file_ids = materialise(
        with_row_numbers(
            files, [], minute_bucket, ["written_at", "file_name"], "file_id"
        )
    )
    numbered_lines = with_row_numbers(
        lines, ["file_name"], col("split"), ["read_no"], "line_no"
    )
    lines_with_ids = lookup_join(
        numbered_lines, file_ids.drop("written_at"), ["file_name"], ["line_no"]
    )
    return lines_with_ids.select(*CITY_LINE_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into nine typed columns and a rejection `reason`, which is null for valid rows.

    The reason is the first failed check, in order: `field_count`, `missing_key`, `bad_number`,
    `too_long`. Headers and empty lines are skipped.
    """
    fields = {name: get("_fields", index) for index, name in enumerate(CITY_COLUMNS)}
    invalid_number_checks = [
        (fields[name] != "") & col(name).isNull()
        for name, data_type in CITY_COLUMNS.items()
        if data_type in _NUMBER_PATTERNS
    ]
    reason = (
        when(col("_fields").isNull(), "field_count")
        .when(col("city").isNull() | col("country").isNull(), "missing_key")
        .when(reduce(operator.or_, invalid_number_checks), "bad_number")
        .when(exceeds_limits(CITY_MAX_LENGTHS), "too_long")
    )
    return (
        lines.filter((col("line_no") != 1) & (col("line_text") != ""))
        .withColumn(
            "_fields",
            evaluate_once(parse_csv_fields(col("line_text"), len(CITY_COLUMNS))),
        )
        .withColumns(
            {
                name: _cast_field(fields[name], data_type)
                for name, data_type in CITY_COLUMNS.items()
            }
        )
        .withColumn("reason", reason)
        .drop("_fields")
    )


def _cast_field(field: Column, data_type: str) -> Column:
    if data_type in _NUMBER_PATTERNS:
        return when(field.rlike(_NUMBER_PATTERNS[data_type]), field.try_cast(data_type))
    return when(field != "", field)
