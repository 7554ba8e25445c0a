WITH ranges(measure, low, high) AS (
    VALUES ('temperature_2m', -90, 60), ('relative_humidity_2m', 0, 100), ('cloud_cover', 0, 100),
        ('wind_direction_10m', 0, 360), ('pressure_msl', 850, 1100), ('is_day', 0, 1),
        ('precipitation', 0, NULL), ('rain', 0, NULL), ('showers', 0, NULL), ('snowfall', 0, NULL),
        ('wind_speed_10m', 0, NULL), ('wind_gusts_10m', 0, NULL)
)
SELECT id, measure, city, event_time, value AS bad_value
FROM ${measure_values} JOIN ranges USING (measure)
WHERE (value < low OR value > high) AND (measure <> 'temperature_2m' OR temperature_unit = '°C')
