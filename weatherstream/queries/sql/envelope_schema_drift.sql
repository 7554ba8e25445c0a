WITH sections(section, path, declared_names) AS (
    VALUES
        ('top', '$', [
            'city', 'latitude', 'longitude', 'generationtime_ms', 'utc_offset_seconds', 'timezone',
            'timezone_abbreviation', 'elevation', 'current_units', 'current'
        ]),
        ('current_units', '$.current_units', ['temperature_2m', 'wind_speed_10m']),
        ('current', '$.current', [
            'time', 'interval', 'temperature_2m', 'apparent_temperature', 'relative_humidity_2m',
            'is_day', 'precipitation', 'rain', 'showers', 'snowfall', 'weathercode', 'cloud_cover',
            'pressure_msl', 'surface_pressure', 'wind_speed_10m', 'wind_direction_10m',
            'wind_gusts_10m'
        ])
), objects AS (
    SELECT sent_at, section, declared_names, try(json_extract(decode(msg_value), path)) AS object
    FROM topic_messages JOIN sections ON try(json_type(decode(msg_value), path)) = 'OBJECT'
)
SELECT section, key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS messages, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
    list_contains(declared_names, key) AS declared
FROM objects, json_each(object)
GROUP BY ALL
