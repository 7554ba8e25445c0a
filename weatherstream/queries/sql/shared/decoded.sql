-- The reading in the column text of each row of the relation documents.
SELECT * EXCLUDE (text, doc, doubles, integers, sections, local_time),
    doc ->> 'city' AS city,
    try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
    try_cast(doc ->> 'generationtime_ms' AS DOUBLE) AS generationtime_ms,
    try_cast(doc ->> 'utc_offset_seconds' AS INT) AS utc_offset_seconds,
    doc ->> 'timezone' AS timezone,
    doc ->> 'timezone_abbreviation' AS timezone_abbreviation,
    try_cast(doc ->> 'elevation' AS DOUBLE) AS elevation,
    try_strptime(local_time, '%Y-%m-%dT%H:%M') AS event_time,
    try_cast(doc ->> '$.current.interval' AS INT) AS interval_sec,
    try_cast(doc ->> '$.current.temperature_2m' AS DOUBLE) AS temperature_2m,
    try_cast(doc ->> '$.current.apparent_temperature' AS DOUBLE) AS apparent_temperature,
    try_cast(doc ->> '$.current.relative_humidity_2m' AS DOUBLE) AS relative_humidity_2m,
    try_cast(doc ->> '$.current.is_day' AS INT) AS is_day,
    try_cast(doc ->> '$.current.precipitation' AS DOUBLE) AS precipitation,
    try_cast(doc ->> '$.current.rain' AS DOUBLE) AS rain,
    try_cast(doc ->> '$.current.showers' AS DOUBLE) AS showers,
    try_cast(doc ->> '$.current.snowfall' AS DOUBLE) AS snowfall,
    try_cast(doc ->> '$.current.weathercode' AS INT) AS weathercode,
    try_cast(doc ->> '$.current.cloud_cover' AS INT) AS cloud_cover,
    try_cast(doc ->> '$.current.pressure_msl' AS DOUBLE) AS pressure_msl,
    try_cast(doc ->> '$.current.surface_pressure' AS DOUBLE) AS surface_pressure,
    try_cast(doc ->> '$.current.wind_speed_10m' AS DOUBLE) AS wind_speed_10m,
    try_cast(doc ->> '$.current.wind_direction_10m' AS INT) AS wind_direction_10m,
    try_cast(doc ->> '$.current.wind_gusts_10m' AS DOUBLE) AS wind_gusts_10m,
    doc ->> '$.current_units.temperature_2m' AS temperature_unit,
    doc ->> '$.current_units.wind_speed_10m' AS wind_speed_unit,
    CASE
        WHEN doc IS NULL THEN 'not_json_object'
        WHEN NOT list_has_all(['NULL', 'OBJECT'], sections)
            OR NOT list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], doubles)
            OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], integers) THEN 'wrong_type'
        WHEN len(city) > 255 OR len(timezone) > 100 OR len(timezone_abbreviation) > 50
            OR len(temperature_unit) > 20 OR len(wind_speed_unit) > 20 THEN 'too_long'
    END AS reason
FROM (
    SELECT *,
        if(try(json_type(text)) = 'OBJECT', text, NULL) AS doc,
        regexp_extract(doc ->> '$.current.time', '^\d{4}-\d\d-\d\dT\d\d:\d\d$') AS local_time,
        json_type(doc, ['$.current', '$.current_units']) AS sections,
        json_type(doc, [
            '$.latitude', '$.longitude', '$.generationtime_ms', '$.elevation',
            '$.current.temperature_2m', '$.current.apparent_temperature',
            '$.current.relative_humidity_2m', '$.current.precipitation', '$.current.rain',
            '$.current.showers', '$.current.snowfall', '$.current.pressure_msl',
            '$.current.surface_pressure', '$.current.wind_speed_10m', '$.current.wind_gusts_10m'
        ]) AS doubles,
        json_type(doc, [
            '$.utc_offset_seconds', '$.current.interval', '$.current.is_day',
            '$.current.weathercode', '$.current.cloud_cover', '$.current.wind_direction_10m'
        ]) AS integers
    FROM documents
)
