SELECT *, count(*) OVER observation AS copies
FROM weather_readings
WHERE city IS NOT NULL AND event_time IS NOT NULL
WINDOW observation AS (PARTITION BY city, event_time)
QUALIFY id = max(id) OVER observation
UNION ALL
SELECT *, 1 FROM weather_readings WHERE city IS NULL OR event_time IS NULL
