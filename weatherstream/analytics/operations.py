"""Operational reports on the ingestion pipeline: weather service, landing area and topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    when,
)

from weatherstream.functions.clock import QUARTER_HOUR, hour_start, to_seconds, utc_time
from weatherstream.functions.json_text import is_object, mask_values
from weatherstream.functions.text import decode_utf8
from weatherstream.operators.dedupe import keep_last
from weatherstream.operators.envelopes import (
    ENVELOPE_FIELDS,
    decode,
    is_observation,
    well_formed_readings,
)
from weatherstream.operators.joins import lookup_join
from weatherstream.operators.running import exact_percentiles
from weatherstream.schemas import ENVELOPE_SECTIONS, MESSAGE_COLUMNS, OBSERVATION_KEY
from weatherstream.scratch import materialise
from weatherstream.sources.landing import get_current_objects
from weatherstream.sources.service import HTTP_OK

HTTP_TOO_MANY_REQUESTS = 429


def summarise_runs(calls: DataFrame) -> DataFrame:
    """Summarise calls, failures, retries and response times for each collection run."""
    distinct_calls = materialise(calls.drop("body_text").distinct())
    status = col("http_status")
    totals = distinct_calls.groupBy("run_at").agg(
        count("*").alias("calls"),
        count_if(status == HTTP_OK).alias("succeeded"),
        count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        count_if(status.isNull()).alias("timed_out"),
        count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias("failed"),
        (count("*") - count_distinct(struct("lat", "lng"))).alias("repeat_calls"),
        F.max("requested_at").alias("last_request"),
    )
    latency_counts = distinct_calls.groupBy("run_at", "elapsed_ms").count()
    percentiles = {"p50_ms": 50, "p95_ms": 95}
    latencies = exact_percentiles(
        latency_counts, ["run_at"], "elapsed_ms", "count", percentiles
    )
    report = totals.join(latencies, "run_at", "left")
    return report.select(
        *totals.drop("last_request").columns, *percentiles, "last_request"
    )


def lag_report(messages: DataFrame) -> DataFrame:
    """Report message volume and event-to-publish lag in seconds per topic partition and hour."""
    keys = ["partition_no", "sent_hour"]
    lag = col("lag")
    message_count = col("messages")
    lags = materialise(
        decode(messages)
        .groupBy(
            "partition_no",
            hour_start(col("sent_at")).alias("sent_hour"),
            (to_seconds(col("sent_at")) - to_seconds(utc_time())).alias("lag"),
        )
        .agg(count("*").alias("messages"), F.sum(length("msg_value")).alias("bytes"))
    )
    totals = lags.groupBy(*keys).agg(
        F.sum(message_count).alias("messages"),
        coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
        F.sum(when(lag < 0, message_count).otherwise(0)).alias("early"),
        F.sum(when(lag > QUARTER_HOUR, message_count).otherwise(0)).alias("late"),
        F.max(lag).alias("max_lag"),
    )
    percentiles = {"p50_lag": 50, "p99_lag": 99}
    report = totals.join(
        exact_percentiles(lags, keys, "lag", "messages", percentiles), keys, "left"
    )
    return report.select(*totals.drop("max_lag").columns, *percentiles, "max_lag")


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that would fail a strict consumer, each with its `reason`."""
    return (
        decode(messages)
        .filter(col("reason").isNotNull())
        .select(*MESSAGE_COLUMNS, "reason")
    )


def flag_first_invalid_messages(invalid_messages: DataFrame) -> DataFrame:
    """Flag each partition's first invalid message, where a strict consumer would stop."""
    first_offsets = invalid_messages.groupBy("partition_no").agg(
        F.min("offset_no").alias("stop")
    )
    joined = lookup_join(
        invalid_messages, first_offsets, ["partition_no"], ["offset_no"]
    )
    return joined.withColumn(
        "first_in_partition", col("offset_no") == col("stop")
    ).drop("stop")


def schema_drift(messages: DataFrame) -> DataFrame:
    """List the topic's fields and JSON types, and whether the consumer's schema declares them.

    Values are masked first so that documents can be counted by structure. There are few distinct
    structures, so parsing them and exploding their fields is cheap.
    """
    seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    shapes = materialise(
        messages.withColumns(
            {"first_seen": col("sent_at"), "last_seen": col("sent_at")}
        )
        .groupBy(mask_values(decode_utf8(col("msg_value"))).alias("value"))
        .agg(count("*").alias("messages"), *seen_aggs)
        .withColumns({"shape_id": sha2("value", 256), "field_name": lit("top")})
    )
    top_level_fields = _explode_json_fields(shapes.filter(is_object(col("value"))))
    is_section = col("field_name").isin(*ENVELOPE_SECTIONS) & col("value").startswith(
        "{"
    )
    fields = top_level_fields.unionByName(
        _explode_json_fields(top_level_fields.filter(is_section))
    )

    is_declared = lit(False)
    for section, field_names in {"top": ENVELOPE_FIELDS, **ENVELOPE_SECTIONS}.items():
        is_declared |= (col("section") == section) & col("field_name").isin(
            *field_names
        )
    return (
        fields.groupBy(
            "section", "field_name", _infer_json_type(col("value")).alias("json_type")
        )
        .agg(F.sum("messages").alias("messages"), *seen_aggs)
        .withColumn("declared", is_declared)
    )


def reconcile_stages(
    puts: DataFrame, messages: DataFrame, readings: DataFrame
) -> DataFrame:
    """Reconcile observation counts per local day across landing area, topic and readings table."""
    landing_readings = well_formed_readings(get_current_objects(puts), "body_text")
    stages = {
        "landing": landing_readings,
        "topic": well_formed_readings(messages),
        "store": readings,
    }
    first_df, *other_dfs = [
        df.filter(is_observation()).select(*OBSERVATION_KEY, lit(stage).alias("stage"))
        for stage, df in stages.items()
    ]
    stage_observations = first_df.unionByName(other_dfs[0]).unionByName(other_dfs[1])
    return (
        stage_observations.groupBy(*OBSERVATION_KEY)
        .agg(*[count_if(col("stage") == stage).alias(stage) for stage in stages])
        .groupBy(
            col("event_time").cast("date").alias("event_date"),
            *[(col(stage) > 0).alias(f"in_{stage}") for stage in stages],
        )
        .agg(
            count("*").alias("observations"),
            F.sum("topic").alias("topic_rows"),
            F.sum("store").alias("store_rows"),
        )
    )


def find_overwrite_losses(puts: DataFrame) -> DataFrame:
    """Find landing object keys where distinct observations overwrote each other.

    Keys include neither country nor UTC offset, so they collide for cities with the same name
    and for the repeated hour at the end of daylight saving time.
    """
    origin_columns = ["latitude", "longitude", "utc_offset_seconds"]
    coordinates_differ = (F.min("latitude") < F.max("latitude")) | (
        F.min("longitude") < F.max("longitude")
    )
    return (
        well_formed_readings(puts, "body_text")
        .dropna(subset=origin_columns)
        .groupBy("object_key", *origin_columns)
        .agg(count("*").alias("puts"), F.max("put_id").alias("last_put_id"))
        .groupBy("object_key")
        .agg(
            F.sum("puts").alias("puts"),
            (count("*") - 1).alias("lost"),
            F.max("last_put_id").alias("last_put_id"),
            when(coordinates_differ, "namesake")
            .otherwise("clock_change")
            .alias("cause"),
        )
        .filter(col("lost") > 0)
    )


def _explode_json_fields(json_objects: DataFrame) -> DataFrame:
    """Explode the JSON object in `value` to one row per field, keeping the last duplicate key."""
    entries = posexplode(from_json("value", "map<string,string>"))
    exploded = json_objects.select(
        *json_objects.drop("section", "field_name", "value").columns,
        col("field_name").alias("section"),
        entries.alias("place", "name", "member"),
    ).withColumnsRenamed({"name": "field_name", "member": "value"})
    return keep_last(exploded, ["shape_id", "section", "field_name"], ["place"]).drop(
        "place"
    )


def _infer_json_type(masked_value: Column) -> Column:
    return (
        when(masked_value.isNull(), "null")
        .when(masked_value == " 0", "string")
        .when(masked_value == "0", "number")
        .when(masked_value.startswith("{"), "object")
        .when(masked_value.startswith("["), "array")
        .otherwise("boolean")
    )
