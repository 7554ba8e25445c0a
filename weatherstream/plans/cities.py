"""Keep the cities table up to date from downloaded city files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weatherstream.errors import raise_on_rejects
from weatherstream.operators.dedupe import keep_first, keep_last
from weatherstream.plans.merging import upsert_with_report
from weatherstream.schemas import (
    CITY_COLUMNS,
    CITY_KEY,
    CITY_MAX_LENGTHS,
    CITY_LINE_COLUMNS,
)
from weatherstream.scratch import cached
from weatherstream.sources.city_files import parse_lines
from weatherstream.sources.database import CitiesDatabase
from weatherstream.sources.tables import TableSpec, Table

CITIES = TableSpec("cities", CITY_COLUMNS, limits=CITY_MAX_LENGTHS)
REJECTED_LINES = TableSpec(
    "rejected_city_lines", {**CITY_LINE_COLUMNS, "reason": "string"}
)


def load_new_cities(
    lines: DataFrame,
    cities: Table | CitiesDatabase,
    quarantine: Table,
    strict: bool = False,
) -> None:
    """Insert the first valid record for each new city; existing rows are never updated.

    Invalid lines go to `quarantine`. With `strict`, any invalid line fails the job before loading.
    """
    cities.create(lines.sparkSession)
    with cached(parse_lines(lines)) as parsed_df:
        valid_df = _quarantine_invalid(parsed_df, quarantine, strict)
        cities.insert_missing(
            keep_first(valid_df, CITY_KEY, ["file_id", "line_no"]), CITY_KEY
        )


def refresh_cities(
    lines: DataFrame, cities: Table, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Upsert each city's first valid record from its latest file and return a full-table report.

    Unlike `load_new_cities`, this updates existing rows. No rows are deleted.
    """
    with cached(parse_lines(lines)) as parsed_df:
        valid_df = _quarantine_invalid(parsed_df, quarantine, strict)
        ranked_df = valid_df.withColumn("earliness", -col("line_no"))
        latest_df = keep_last(ranked_df, CITY_KEY, ["file_id", "earliness"])
        return upsert_with_report(cities, latest_df, CITY_KEY)


def validate_lines(lines: DataFrame, quarantine: Table) -> None:
    """Write invalid lines to `quarantine` without loading any cities."""
    _quarantine_invalid(parse_lines(lines), quarantine, strict=False)


def _quarantine_invalid(
    parsed_df: DataFrame, quarantine: Table, strict: bool
) -> DataFrame:
    invalid_df = parsed_df.filter(col("reason").isNotNull()).select(
        *REJECTED_LINES.columns
    )
    if strict:
        raise_on_rejects(
            invalid_df,
            "invalid city line",
            ["file_id", "line_no", "file_name", "reason"],
        )
    quarantine.insert_missing(
        invalid_df, ["file_id", "file_name", "line_no", "line_text"]
    )
    return parsed_df.filter(col("reason").isNull()).select(
        "file_id", "line_no", *CITY_COLUMNS
    )
