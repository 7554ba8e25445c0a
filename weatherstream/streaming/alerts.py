"""Per-city alerts for temperature band changes and inactivity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from weatherstream.functions.clock import (
    HOUR,
    period_index,
    seconds_interval,
    utc_time,
    timestamp_ntz_literal,
)
from weatherstream.functions.weather import temperature_band
from weatherstream.operators.dedupe import keep_first, keep_last
from weatherstream.operators.envelopes import well_formed_readings
from weatherstream.operators.running import with_preceding_totals
from weatherstream.operators.series import runs
from weatherstream.schemas import MESSAGE_POSITION
from weatherstream.scratch import cached
from weatherstream.sources.tables import BY_LOAD, TableSpec, Table, partition_by_day
from weatherstream.streaming.runner import MicroBatch, CheckpointConfig, start
from weatherstream.streaming.topic_clock import EndOffsetsProvider, advance_clock

_BANDED_READING = {
    "partition_no": "int",
    "offset_no": "bigint",
    "city": "string",
    "utc_time": "timestamp_ntz",
    "temperature_2m": "double",
}
BAND_CHANGES = TableSpec(
    "band_changes",
    {**_BANDED_READING, "old_band": "string", "new_band": "string"},
    [BY_LOAD],
)
SILENCES = TableSpec(
    "silences",
    {"msg_key": "binary", "last_seen": "timestamp_ntz", "resumed_at": "timestamp_ntz"},
    [partition_by_day("last_seen")],
)

_LAST_ACCEPTED_STATE = TableSpec(
    "last_accepted", {**_BANDED_READING, "new_band": "string"}
)
# Each key's latest timestamp up to the watermark, plus any later ones, for which `silent` is null.
_LAST_SEEN_STATE = TableSpec(
    "last_seen",
    {"msg_key": "binary", "last_seen": "timestamp_ntz", "silent": "boolean"},
)
_OFFSET_BLOCK_BITS = 16
_MIN_LONG = -(2**63)


def band_changes(
    messages: DataFrame, alerts: Table, progress: CheckpointConfig
) -> StreamingQuery:
    """Append an alert whenever a city's temperature moves into a different band.

    Each partition must arrive in offset order. A reading is accepted only if it is newer than all
    previous ones for its city and partition, so duplicates and late readings raise no alerts.
    """
    key_cols = ["partition_no", "city"]
    readings_df = (
        well_formed_readings(messages)
        .withColumn("utc_time", utc_time())
        .withColumn("new_band", temperature_band(col("temperature_2m")))
        .filter(col("utc_time") <= col("sent_at"))
        .select(*_LAST_ACCEPTED_STATE.columns)
        .dropna()
    )

    def process_batch(batch: MicroBatch) -> None:
        prev_state_df = batch.carried_over(_LAST_ACCEPTED_STATE).withColumn(
            "offset_no", lit(_MIN_LONG)
        )
        combined_df = batch.rows.unionByName(prev_state_df)
        with cached(
            keep_first(combined_df, [*key_cols, "utc_time"], ["offset_no"])
        ) as deduped_df:
            offset_block = shiftright("offset_no", _OFFSET_BLOCK_BITS)
            running_aggs = {"before": (F.max, struct("utc_time", "new_band"))}
            changes_df = (
                with_preceding_totals(
                    deduped_df, key_cols, offset_block, ["offset_no"], running_aggs
                )
                .filter(col("utc_time") > col("before.utc_time"))
                .withColumn("old_band", col("before.new_band"))
                .filter(col("new_band") != col("old_band"))
            )
            batch.append_once(changes_df, alerts)
            batch.carry_over(
                keep_last(deduped_df, key_cols, ["utc_time"]), _LAST_ACCEPTED_STATE
            )

    return start(readings_df, process_batch, progress)


def silent_keys(
    messages: DataFrame,
    alerts: Table,
    progress: CheckpointConfig,
    ends: EndOffsetsProvider = dict,
    patience_seconds: int = HOUR,
) -> StreamingQuery:
    """Open an alert when a key is inactive for over `patience_seconds`; close it when it resumes.

    Inactivity is measured against the topic watermark rather than processing time, so a replay
    raises the same alerts. If `ends` provides end offsets, the watermark waits for partitions with
    unread messages. An alert is retracted if the key's next message was in fact sent in time.
    """
    alert_key = ["msg_key", "last_seen"]
    sent_at = col("sent_at")
    is_open = col("resumed_at").isNull()

    def process_batch(batch: MicroBatch) -> None:
        watermark = timestamp_ntz_literal(advance_clock(batch, batch.rows, ends).after)
        prev_state_df = batch.carried_over(_LAST_SEEN_STATE)
        # A key can't time out within a `patience_seconds` window, so its min and max times suffice.
        activity_df = (
            batch.rows.select("msg_key", "sent_at")
            .dropna()
            .union(prev_state_df.select(*alert_key))
            .groupBy("msg_key", period_index(sent_at, patience_seconds))
            .agg(
                array_distinct(array(F.min("sent_at"), F.max("sent_at"))).alias("ends")
            )
            .select("msg_key", explode("ends").alias("sent_at"))
        )
        pending_df = activity_df.filter(sent_at > watermark).toDF(*alert_key)
        gaps_df = runs(
            activity_df.filter(sent_at <= watermark),
            ["msg_key"],
            "sent_at",
            max_step=patience_seconds,
        ).selectExpr("msg_key", "last_time AS last_seen", "next_time AS resumed_at")
        with cached(gaps_df):
            is_inactive = (
                col("last_seen") + seconds_interval(patience_seconds) < watermark
            )
            last_seen_df = gaps_df.filter(is_open).withColumn("silent", is_inactive)
            state_df = batch.carry_over(
                last_seen_df.unionByName(pending_df, allowMissingColumns=True),
                _LAST_SEEN_STATE,
            )
            new_alerts_df = state_df.filter("silent").join(
                prev_state_df.filter("silent"), alert_key, "left_anti"
            )
            updates_df = gaps_df.filter(~is_open).unionByName(
                new_alerts_df, allowMissingColumns=True
            )
            alerts.upsert(updates_df, alert_key)
            alerts.delete(
                prev_state_df.filter("silent").join(gaps_df, alert_key, "left_anti"),
                alert_key,
            )

    return start(messages.select("msg_key", *MESSAGE_POSITION), process_batch, progress)
