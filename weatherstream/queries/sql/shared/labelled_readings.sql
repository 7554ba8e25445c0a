-- Stored readings with their UTC time, condition, and temperature if it can be trusted.
SELECT *,
    event_time - to_seconds(utc_offset_seconds) AS utc_time,
    ${condition_label} AS condition_label,
    if(temperature_unit = '°C' AND temperature_2m BETWEEN -90 AND 60, temperature_2m, NULL)
        AS celsius,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AS located
FROM weather_readings
