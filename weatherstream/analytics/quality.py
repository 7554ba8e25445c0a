"""Data quality reports on the completeness and consistency of stored data."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    trim,
    try_divide,
    when,
)

from weatherstream.functions.clock import (
    DAY,
    QUARTER_HOUR,
    period_index,
    period_start,
    utc_time,
)
from weatherstream.functions.weather import to_celsius, to_kmh
from weatherstream.operators.joins import lookup_join
from weatherstream.operators.running import with_preceding_totals
from weatherstream.schemas import CITY_KEY, MEASURES
from weatherstream.scratch import materialise

SLOTS_PER_DAY = DAY // QUARTER_HOUR


def normalised(readings: DataFrame) -> DataFrame:
    """Convert readings to UTC, degrees Celsius and km/h; values in unknown units become null."""
    return readings.select(
        "id",
        "city",
        utc_time().alias("utc_time"),
        to_celsius(col("temperature_2m")).alias("temperature_c"),
        to_celsius(col("apparent_temperature")).alias("apparent_c"),
        to_kmh(col("wind_speed_10m")).alias("wind_kmh"),
        to_kmh(col("wind_gusts_10m")).alias("gusts_kmh"),
    )


def measure_profile(readings: DataFrame) -> DataFrame:
    """Profile each measure per local day: completeness, range, mean and exact distinct count.

    All statistics come from one frequency table, which is partially aggregated before the shuffle.
    """
    values = array(*[col(measure).cast("double") for measure in MEASURES])
    value, frequency = col("value"), col("times")
    non_null_count = F.sum(when(value.isNotNull(), frequency).otherwise(0))
    return (
        readings.select(
            col("event_time").cast("date").alias("event_date"),
            posexplode(values).alias("measure_no", "value"),
        )
        .groupBy("event_date", "measure_no", "value")
        .agg(count("*").alias("times"))
        .groupBy("event_date", get(lit(list(MEASURES)), "measure_no").alias("measure"))
        .agg(
            F.sum(frequency).alias("row_count"),
            (F.sum(frequency) - non_null_count).alias("null_count"),
            count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(F.sum(value * frequency), non_null_count).alias("mean_value"),
        )
    )


def coverage(readings: DataFrame) -> DataFrame:
    """Count known, reporting and missing cities per 15-minute slot of each UTC day with data."""
    slot_no = col("slot_no")
    is_city_row = col("city").isNotNull()
    # Grouping sets compute the counts per slot and each city's first slot in a single pass.
    slot_counts = materialise(
        readings.select("city", period_index(utc_time(), QUARTER_HOUR).alias("slot_no"))
        .dropna()
        .groupBy("city", "slot_no")
        .agg(count("*").alias("rows"))
        .withColumn("seen_in", slot_no)
        .groupingSets([["slot_no"], ["city"]], "slot_no", "city")
        .agg(
            F.min("seen_in").alias("first"),
            F.sum("rows").alias("rows"),
            count("*").alias("n"),
        )
        .groupBy(col("first").alias("slot_no"))
        .agg(
            F.sum(when(~is_city_row, col("rows"))).alias("row_count"),
            F.sum(when(~is_city_row, col("n"))).alias("reporting"),
            count_if(is_city_row).alias("newcomers"),
        )
    )
    day_start_slot = slot_no - slot_no % SLOTS_PER_DAY
    all_slots = (
        slot_counts.select(day_start_slot.alias("slot_no"))
        .distinct()
        .select(
            explode(sequence(slot_no, slot_no + SLOTS_PER_DAY - 1)).alias("slot_no")
        )
        .join(slot_counts, "slot_no", "left")
        .fillna(0)
    )
    running_totals = {"known_before": (F.sum, col("newcomers"))}
    known_city_count = coalesce("known_before", lit(0)) + col("newcomers")
    return with_preceding_totals(
        all_slots, [], day_start_slot, ["slot_no"], running_totals
    ).select(
        period_start(slot_no, QUARTER_HOUR).alias("slot"),
        "row_count",
        "reporting",
        known_city_count.alias("known"),
        (known_city_count - col("reporting")).alias("missing"),
    )


def name_conflicts(cities: DataFrame) -> DataFrame:
    """Find cities whose names match after trimming, lowercasing and Unicode normalisation.

    `namesakes` counts the other rows with exactly this name, which share its landing keys and
    readings. `variants` counts the other spellings in the same country.
    """
    names = materialise(
        cities.select(*CITY_KEY, _normalise_name(col("city")).alias("folded_name"))
    )
    count_specs = {
        "group_size": (["folded_name"], "inner"),
        "same_name": (["city"], "left"),
        "same_country": (["folded_name", "country"], "left"),
    }
    conflicts = names
    for count_column, (keys, how) in count_specs.items():
        duplicate_keys = (
            names.groupBy(*keys)
            .agg(count("*").alias(count_column))
            .filter(col(count_column) > 1)
        )
        conflicts = lookup_join(conflicts, duplicate_keys, keys, CITY_KEY, how)
    return conflicts.select(
        *CITY_KEY,
        "folded_name",
        (coalesce("same_name", lit(1)) - 1).alias("namesakes"),
        (coalesce("same_country", lit(1)) - 1).alias("variants"),
        "group_size",
    )


def _normalise_name(name: Column) -> Column:
    """Trim, lowercase and NFC-normalise a name. Only non-ASCII names need the Python UDF."""

    @arrow_udf("string")
    def to_lower_nfc(names: pa.Array) -> pa.Array:
        non_null_names = names.drop_null().to_pylist()
        normalised_names = [
            unicodedata.normalize("NFC", text.lower()) for text in non_null_names
        ]
        return pc.replace_with_mask(
            names, names.is_valid(), pa.array(normalised_names, names.type)
        )

    name = trim(name)
    return coalesce(
        to_lower_nfc(when(octet_length(name) > length(name), name)), lower(name)
    )
