"""Per-city time series analysis: gaps, runs of equal values, rolling metrics and resampling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from weatherstream.analytics.observations import (
    deduplicate_by_local_time,
    deduplicate_by_utc_time,
)
from weatherstream.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    QUARTER_HOUR,
    from_micros,
    seconds_interval,
    to_micros,
)
from weatherstream.functions.weather import condition_label, validated_celsius
from weatherstream.operators.portions import estimate_task_count
from weatherstream.operators.series import TimeRangeWindows, runs

_SLOT_MICROS = QUARTER_HOUR * MICROS_PER_SECOND
_HOUR_MICROS = HOUR * MICROS_PER_SECOND
_DAY_MICROS = DAY * MICROS_PER_SECOND


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps in each city's 15-minute series and count the missed collection runs."""
    series = deduplicate_by_utc_time(readings)
    num_tasks = _estimate_task_count(readings)
    contiguous_runs = runs(
        series, ["city"], "utc_time", max_step=QUARTER_HOUR, tasks=num_tasks
    )
    gap_micros = to_micros(col("next_time")) - to_micros(col("last_time"))
    return contiguous_runs.filter(col("next_time").isNotNull()).select(
        "city",
        col("last_time").alias("last_before"),
        col("next_time").alias("first_after"),
        call_function("div", gap_micros - 1, lit(_SLOT_MICROS)).alias("missing_runs"),
    )


def frozen_feeds(readings: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs of readings in which a city's temperature, pressure and wind speed are constant."""
    measures = ["temperature_2m", "pressure_msl", "wind_speed_10m"]
    series = deduplicate_by_utc_time(readings, *measures)
    num_tasks = _estimate_task_count(readings, *measures)
    constant_runs = runs(
        series,
        ["city"],
        "utc_time",
        same=measures,
        min_rows=min_readings,
        tasks=num_tasks,
    )
    return constant_runs.select(
        "city", "first_time", "last_time", "readings", *measures
    )


def condition_spells(readings: DataFrame, max_pause: int = 30 * MINUTE) -> DataFrame:
    """Group each city's consecutive readings into runs of the same weather condition.

    `next_label` holds the following condition if it starts within `max_pause` seconds.
    """
    series = deduplicate_by_utc_time(readings, "weathercode").withColumn(
        "condition_label", condition_label()
    )
    run_columns = ["condition_label"]
    num_tasks = _estimate_task_count(readings, "weathercode")
    condition_runs = runs(
        series,
        ["city"],
        "utc_time",
        same=run_columns,
        max_step=max_pause,
        tasks=num_tasks,
    )
    is_next_contiguous = col("next_time") <= col("last_time") + seconds_interval(
        max_pause
    )
    return condition_runs.select(
        "city",
        "first_time",
        "last_time",
        "condition_label",
        "readings",
        when(is_next_contiguous, col("next_condition_label")).alias("next_label"),
    )


def trailing_weather(readings: DataFrame) -> DataFrame:
    """Compute per-city rolling 1-hour and 24-hour metrics and the 3-hour pressure change.

    Each reading's 24-hour window is split into the current day up to the reading and the previous
    day after the same time. Both are running aggregates, so the cost per row doesn't grow with
    the number of readings per day, and each window partition holds two days of one city.
    """
    series = (
        deduplicate_by_local_time(
            readings, "temperature_2m", "precipitation", "pressure_msl"
        )
        .withColumn("micros", to_micros(col("event_time")))
        .withColumn("days_back", explode(lit([0, 1])))
        .withColumn("day", date_add(col("event_time").cast("date"), col("days_back")))
    )
    two_day_window = Window.partitionBy("city", "day")
    time_window = two_day_window.orderBy("micros")
    forward_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = two_day_window.orderBy(
        (col("micros") % _DAY_MICROS).desc(), "days_back"
    )
    reverse_window = reverse_window.rowsBetween(Window.unboundedPreceding, 0)

    def build_partial_aggs(
        agg_func: Callable[[Column], Column], column: str
    ) -> tuple[Column, Column]:
        today, yesterday = (
            when(col("days_back") == offset, col(column)) for offset in (0, 1)
        )
        return agg_func(today).over(forward_window), agg_func(yesterday).over(
            reverse_window
        )

    rain_today, rain_yesterday = build_partial_aggs(F.sum, "precipitation")
    lag_3h_window = time_window.rangeBetween(-3 * _HOUR_MICROS, -3 * _HOUR_MICROS)
    metrics = {
        "temp_1h": avg("temperature_2m").over(
            time_window.rangeBetween(1 - _HOUR_MICROS, 0)
        ),
        "min_temp_24h": least(*build_partial_aggs(F.min, "temperature_2m")),
        "max_temp_24h": greatest(*build_partial_aggs(F.max, "temperature_2m")),
        "precipitation_24h": coalesce(
            rain_today + rain_yesterday, rain_today, rain_yesterday
        ),
        "pressure_change_3h": col("pressure_msl")
        - F.max("pressure_msl").over(lag_3h_window),
    }
    current_day_rows = series.withColumns(metrics).filter(col("days_back") == 0)
    return current_day_rows.select("city", "event_time", *metrics)


def resampled_temperature(readings: DataFrame, max_gap: int = 3 * HOUR) -> DataFrame:
    """Resample each city's temperature to 15-minute UTC slots.

    Gaps of up to `max_gap` seconds are filled by linear interpolation.
    """
    observed = deduplicate_by_utc_time(
        readings, validated_celsius().alias("celsius")
    ).dropna(subset="celsius")
    lookahead = TimeRangeWindows(["city"], "utc_time", after=max_gap)
    segments = lookahead.add(
        observed.withColumn("start", to_micros(col("utc_time"))),
        {"end": lookahead.next("start"), "end_celsius": lookahead.next("celsius")},
    )
    start = col("start")
    end = col("end")
    slot = col("slot")
    first_slot = start + pmod(-start, lit(_SLOT_MICROS))
    inclusive_end = coalesce(end - 1, start)
    slots = sequence(first_slot, inclusive_end, lit(_SLOT_MICROS))
    temp_delta = (col("end_celsius") - col("celsius")) * (
        (slot - start) / (end - start)
    )
    return (
        segments.withColumn("slot", explode(when(first_slot <= inclusive_end, slots)))
        .withColumn("filled", slot != start)
        .select(
            "city",
            from_micros(slot).alias("slot"),
            when(col("filled"), col("celsius") + temp_delta)
            .otherwise(col("celsius"))
            .alias("temperature"),
            "filled",
        )
    )


def _estimate_task_count(readings: DataFrame, *columns: str) -> int | None:
    """Estimate the number of tasks needed to process the per-city series of `columns`."""
    return estimate_task_count(readings.select("id", "city", "event_time", *columns))
