SELECT id, city, utc_time,
    (temperature_2m - zero) / degree AS temperature_c,
    (apparent_temperature - zero) / degree AS apparent_c,
    wind_speed_10m * factor AS wind_kmh, wind_gusts_10m * factor AS gusts_kmh
FROM ${labelled_readings}
LEFT JOIN (VALUES ('°C', 0, 1), ('°F', 32, 1.8)) AS scales(temperature_unit, zero, degree)
    USING (temperature_unit)
LEFT JOIN (VALUES ('km/h', 1), ('m/s', 3.6), ('mp/h', 1.609344), ('kn', 1.852))
    AS speeds(wind_speed_unit, factor) USING (wind_speed_unit)
