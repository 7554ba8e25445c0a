SELECT 'area' AS panel, event_time::DATE::TIMESTAMP AS bucket, NULL::VARCHAR AS condition_label,
    count(*) AS row_count, NULL::DOUBLE AS temp, NULL::DOUBLE AS rain_intensity
FROM weather_readings GROUP BY ALL
UNION ALL
SELECT 'combo', date_trunc('hour', event_time), NULL, NULL, avg(temperature_2m), sum(precipitation)
FROM weather_readings GROUP BY ALL
UNION ALL
SELECT 'gauge', NULL, NULL, NULL, avg(temperature_2m), NULL
FROM weather_readings WHERE event_time > TIMESTAMP '2025-10-26 11:00:00'
UNION ALL
SELECT 'pie', NULL, condition_label, count(*), NULL, NULL
FROM ${labelled_readings} WHERE event_time >= TIMESTAMP '2025-10-25 12:00:00' GROUP BY ALL
