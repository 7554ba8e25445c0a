SELECT * FROM ${labelled_readings}
WHERE city IS NOT NULL AND event_time IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY city, event_time)
