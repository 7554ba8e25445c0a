"""Approximate analytics using sketches and Bloom filters."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from weatherstream.operators import bloom
from weatherstream.operators.envelopes import is_observation, well_formed_readings
from weatherstream.operators.frequent import frequent_items
from weatherstream.schemas import OBSERVATION_KEY
from weatherstream.scratch import materialise
from weatherstream.sources.tables import TableSpec

DAILY_SKETCHES = TableSpec(
    "daily_sketches",
    {
        "event_date": "date",
        "row_count": "bigint",
        "cities": "binary",
        "observations": "binary",
    },
)
STORED_OBSERVATIONS = TableSpec("stored_observations", bloom.FILTER_COLUMNS)

QUANTILE_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "pressure_msl",
    "wind_speed_10m",
    "wind_gusts_10m",
)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of cities and observations per local day."""
    return (
        readings.filter(is_observation())
        .groupBy(col("event_time").cast("date").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("city"), _HLL_BITS).alias("cities"),
            hll_sketch_agg(xxhash64(*OBSERVATION_KEY), _HLL_BITS).alias("observations"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cities and observations per day, and distinct cities per trailing week."""
    is_current_day = col("days_later") == 0

    def get_current_day_value(metric: Column) -> Column:
        return F.max(when(is_current_day, metric))

    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("event_date", col("days_later")).alias("event_date"))
        .agg(
            get_current_day_value(col("row_count")).alias("row_count"),
            get_current_day_value(hll_sketch_estimate("cities")).alias("cities_day"),
            get_current_day_value(hll_sketch_estimate("observations")).alias(
                "observations_day"
            ),
            hll_sketch_estimate(hll_union_agg("cities")).alias("cities_week"),
        )
        .filter(col("row_count").isNotNull())
    )


def measure_quantiles(readings: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate daily percentiles of `QUANTILE_MEASURES` to within the relative `rank_error`."""
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            count(measure).alias("count"),
            percentile_approx(measure, list(QUANTILES.values()), accuracy).alias(
                "values"
            ),
        ).alias(measure)
        for measure in QUANTILE_MEASURES
    ]
    return (
        readings.filter(col("event_time").isNotNull())
        .groupBy(col("event_time").cast("date").alias("event_date"))
        .agg(*summaries)
        .unpivot("event_date", list(QUANTILE_MEASURES), "measure", "summary")
        .filter(col("summary.count") > 0)
        .select(
            "event_date",
            "measure",
            col("summary.count").alias("value_count"),
            *[
                col("summary.values")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def hot_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all keys with at least `share` of the keyed messages, and none below `share` / 2.

    A frequent-items sketch with 40 / `share` counters overestimates by less than `share` / 10,
    so a threshold of 0.75 * `share` satisfies both guarantees.
    """
    keyed_messages = messages.filter(col("msg_key").isNotNull())
    return (
        frequent_items(
            keyed_messages,
            F.hex("msg_key"),
            math.ceil(2 / share),
            math.ceil(40 / share),
        )
        .select(inline("frequent"), "total")
        .filter(col("count") >= 0.75 * share * col("total"))
        .selectExpr(
            "unhex(item) AS msg_key", "count AS messages", "total AS total_messages"
        )
    )


def build_observation_bloom_filter(readings: DataFrame) -> DataFrame:
    """Build a Bloom filter of the stored observation keys, using about 1.5 bytes per key."""
    return bloom.build_filter(readings.filter(is_observation()), OBSERVATION_KEY)


def flag_possible_duplicates(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag observations that match the Bloom filter as `maybe_stored`.

    False positives are possible, but unflagged observations are definitely new.
    """
    id_columns = ["partition_no", "offset_no"]
    observations = well_formed_readings(messages).filter(is_observation())
    probe_keys = materialise(observations.select(*id_columns, *OBSERVATION_KEY))
    return bloom.probe_filter(
        probe_keys, bloom_filter, OBSERVATION_KEY, id_columns, "maybe_stored"
    )
