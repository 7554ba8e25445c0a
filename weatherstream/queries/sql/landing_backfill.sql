SELECT * EXCLUDE (put_id, run_at, put_at, object_key, body_text, is_current, reason)
FROM ${decoded_puts} ANTI JOIN weather_readings USING (city, event_time)
WHERE is_current AND reason IS NULL AND city IS NOT NULL AND event_time IS NOT NULL
QUALIFY put_id = max(put_id) OVER (PARTITION BY city, event_time)
