SELECT * FROM ${labelled_readings}
WHERE located AND utc_time IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY latitude, longitude, utc_time)
