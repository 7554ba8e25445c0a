SELECT event_time::DATE AS event_date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    min(event_time) AS first_time, max(event_time) AS last_time, count(DISTINCT city) AS city_names
FROM weather_readings
GROUP BY ALL
