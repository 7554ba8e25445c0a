WITH marked AS (
    SELECT *, id = max(id) OVER observation AS is_last
    FROM weather_readings
    WHERE city IS NOT NULL AND event_time IS NOT NULL
        AND latitude + longitude + utc_offset_seconds IS NOT NULL
    WINDOW observation AS (PARTITION BY city, latitude, longitude, event_time, utc_offset_seconds)
)
SELECT date_trunc('hour', event_time) AS time,
    count(*) AS row_count, count(*) FILTER (is_last) AS observations,
    avg(temperature_2m) AS temp_with_repeats, avg(temperature_2m) FILTER (is_last) AS temp,
    sum(precipitation) AS rain_with_repeats, sum(precipitation) FILTER (is_last) AS rain_intensity
FROM marked
GROUP BY ALL
