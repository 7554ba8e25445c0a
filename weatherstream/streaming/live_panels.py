"""Streaming jobs that update dashboard tables directly from the topic.

Every well-formed message is processed, including duplicates and late arrivals, so results don't
depend on arrival order or batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weatherstream.analytics.city_match import SITE_COLUMNS, with_nearest_city
from weatherstream.analytics.panels import PIE_SPAN
from weatherstream.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    hour_start,
    ceil_period_index,
    period_start,
    utc_time,
)
from weatherstream.functions.weather import condition_label, temperature_band
from weatherstream.operators.dedupe import keep_last
from weatherstream.operators.envelopes import decode, well_formed_readings
from weatherstream.plans.merging import INCREMENT_COLUMNS, merge_totals, plus
from weatherstream.schemas import MESSAGE_POSITION, SENDING_ORDER
from weatherstream.scratch import cached
from weatherstream.sources.tables import TableSpec, Partition, Table, partition_by_day
from weatherstream.streaming.runner import MicroBatch, CheckpointConfig, start

_CITY_BUCKETS = 8
BATCHES_PER_COMPACTION = 8

HOURLY_CHART = TableSpec(
    "hourly_chart",
    {
        "time": "timestamp_ntz",
        "total_records": "bigint",
        "temp": "double",
        "rain_intensity": "double",
    },
    [partition_by_day("time")],
)
SLIDING_GAUGE = TableSpec(
    "sliding_gauge",
    {
        "window_end": "timestamp_ntz",
        "readings": "bigint",
        "avg_temp": "double",
        "band": "string",
    },
    [partition_by_day("window_end")],
)
CONDITIONS_PIE = TableSpec(
    "conditions_pie",
    {"condition_label": "string", "city_count": "bigint", "city_names": "bigint"},
)
# A city can have multiple row versions until its bucket is compacted; see `latest_per_city`.
CURRENT_WEATHER = TableSpec(
    "current_weather",
    {
        "city": "string",
        "utc_time": "timestamp_ntz",
        "event_time": "timestamp_ntz",
        "temperature_2m": "double",
        "precipitation": "double",
        "weathercode": "int",
        "wind_speed_10m": "double",
        **MESSAGE_POSITION,
    },
    [Partition("bucket", "int", lambda: pmod(F.hash("city"), lit(_CITY_BUCKETS)))],
)
COUNTRY_METRIC_COLUMNS = {
    "country": "string",
    "hour_start": "timestamp_ntz",
    "readings": "bigint",
    "wet_readings": "bigint",
    "avg_temp": "double",
}
COUNTRY_WEATHER = TableSpec(
    "country_weather",
    {
        **COUNTRY_METRIC_COLUMNS,
        "temp_sum": "double",
        "temp_count": "bigint",
        **INCREMENT_COLUMNS,
    },
    [partition_by_day("hour_start")],
)

# Each label has one row per event time with its reading count (null city), and one row per city
# with its latest event time. The row with a null label holds the stream time (max `sent_at`).
_PIE_STATE = TableSpec(
    "pie",
    {
        "condition_label": "string",
        "city": "string",
        "latest": "timestamp_ntz",
        "readings": "bigint",
    },
)


def hourly_chart(
    messages: DataFrame, chart: Table, progress: CheckpointConfig
) -> StreamingQuery:
    """Upsert the reading count, mean temperature and total precipitation per local hour."""
    hourly_df = (
        well_formed_readings(messages)
        .groupBy(hour_start(col("event_time")).alias("time"))
        .agg(
            count("*").alias("total_records"),
            avg("temperature_2m").alias("temp"),
            F.sum("precipitation").alias("rain_intensity"),
        )
    )
    return start(
        hourly_df, lambda batch: chart.upsert(batch.rows, ["time"]), progress, "update"
    )


def sliding_gauge(
    messages: DataFrame, gauge: Table, progress: CheckpointConfig
) -> StreamingQuery:
    """Upsert mean temperature and its band for one-hour UTC windows sliding every 15 minutes."""
    first_end_index = ceil_period_index(utc_time(), QUARTER_HOUR)
    last_end_index = first_end_index + (HOUR // QUARTER_HOUR - 1)
    windowed_df = (
        well_formed_readings(messages)
        .filter(col("temperature_2m").isNotNull())
        .withColumn("end_no", explode(sequence(first_end_index, last_end_index)))
        .groupBy("end_no")
        .agg(count("*").alias("readings"), avg("temperature_2m").alias("avg_temp"))
        .withColumn("window_end", period_start(col("end_no"), QUARTER_HOUR))
        .withColumn("band", temperature_band(F.round("avg_temp", 6)))
    )
    return start(
        windowed_df,
        lambda batch: gauge.upsert(batch.rows, ["window_end"]),
        progress,
        "update",
    )


def conditions_pie(
    messages: DataFrame, pie: Table, progress: CheckpointConfig
) -> StreamingQuery:
    """Count readings and cities per condition over the 24 hours before the latest `sent_at`.

    For each condition, the state holds a count per event time and the latest event time per city.
    Both are evicted once they are older than the window.
    """
    label = col("condition_label")
    latest_time = col("latest")
    state_entries = expr("""stack(3,
            condition_label, NULL, event_time, 1L,
            condition_label, city, event_time, 0L,
            NULL, NULL, sent_at, 0L)""")

    def process_batch(batch: MicroBatch) -> None:
        counted_time = when(label.isNotNull() & col("city").isNull(), latest_time)
        merged_df = (
            batch.rows.unionByName(batch.carried_over(_PIE_STATE))
            .groupBy("condition_label", "city", counted_time.alias("counted_time"))
            .agg(
                F.max(latest_time).alias("latest"), F.sum("readings").alias("readings")
            )
        )
        with cached(merged_df):
            stream_time = (
                merged_df.filter(label.isNull()).agg(F.max(latest_time)).scalar()
            )
            recent_df = batch.carry_over(
                merged_df.filter(latest_time >= stream_time - lit(PIE_SPAN)), _PIE_STATE
            )
        pie.replace(
            recent_df.filter(label.isNotNull())
            .groupBy(label)
            .agg(
                F.sum("readings").alias("city_count"), count("city").alias("city_names")
            )
        )

    labelled_df = decode(messages).withColumn("condition_label", condition_label())
    return start(
        labelled_df.select(state_entries.alias(*_PIE_STATE.columns)),
        process_batch,
        progress,
    )


def current_weather(
    messages: DataFrame, current: Table, progress: CheckpointConfig
) -> StreamingQuery:
    """Maintain each city's latest observation, dropping future-dated readings as clock errors.

    Each batch appends one row version per city in that batch. Versions are deduplicated on read,
    so even a full replay never reverts a city to an older observation. Every few batches, one
    bucket is compacted in round-robin order to remove stale versions.
    """
    valid_df = (
        well_formed_readings(messages)
        .withColumn("utc_time", utc_time())
        .filter(col("city").isNotNull() & (col("utc_time") <= col("sent_at")))
        .select(*CURRENT_WEATHER.columns)
    )

    def process_batch(batch: MicroBatch) -> None:
        current.append(latest_per_city(batch.rows))
        compaction_index, batches_since_compaction = divmod(
            batch.number + 1, BATCHES_PER_COMPACTION
        )
        if batches_since_compaction == 0:
            current.rewrite_partition(
                batch.spark, compaction_index % _CITY_BUCKETS, latest_per_city
            )

    return start(valid_df, process_batch, progress)


def latest_per_city(versions: DataFrame) -> DataFrame:
    """Return the latest row for each city in a `CURRENT_WEATHER` table."""
    return keep_last(versions, ["city"], ["utc_time", *SENDING_ORDER])


def country_weather(
    messages: DataFrame,
    read_cities: Callable[[], DataFrame],
    country_table: Table,
    progress: CheckpointConfig,
) -> StreamingQuery:
    """Maintain hourly weather aggregates per country; unmatched readings get a null country.

    The city lookup is reloaded for each batch, so adding cities doesn't require a restart.
    """
    merge_funcs = dict.fromkeys(
        ["readings", "wet_readings", "temp_sum", "temp_count"], plus
    )
    key_columns = ["country", "hour_start"]

    def process_batch(batch: MicroBatch) -> None:
        site_totals_df = batch.rows.groupBy(*SITE_COLUMNS, "hour_start").agg(
            count("*").alias("readings"),
            count_if(col("precipitation") > 0).alias("wet_readings"),
            F.sum("temperature_2m").alias("temp_sum"),
            count("temperature_2m").alias("temp_count"),
        )
        with cached(site_totals_df):
            increment_df = (
                with_nearest_city(site_totals_df, read_cities(), ["hour_start"], "left")
                .groupBy(*key_columns)
                .agg(*[F.sum(name).alias(name) for name in merge_funcs])
            )
            derived_columns = {"avg_temp": try_divide("temp_sum", "temp_count")}
            merge_totals(
                country_table,
                increment_df,
                batch.increment_id,
                key_columns,
                merge_funcs,
                derived_columns,
            )

    hour = hour_start(col("event_time")).alias("hour_start")
    readings_df = well_formed_readings(messages).select(
        *SITE_COLUMNS, hour, "temperature_2m", "precipitation"
    )
    return start(readings_df, process_batch, progress)
