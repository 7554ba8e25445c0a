-- One row per stored reading and measure.
SELECT * FROM weather_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (
    temperature_2m, apparent_temperature, relative_humidity_2m, is_day, precipitation, rain,
    showers, snowfall, weathercode, cloud_cover, pressure_msl, surface_pressure, wind_speed_10m,
    wind_direction_10m, wind_gusts_10m
))
