SELECT event_time::DATE::TIMESTAMP AS date, count(*) AS total_records
FROM weather_readings
GROUP BY ALL
ORDER BY date DESC NULLS FIRST
