SELECT condition_label, count(*) AS city_count
FROM ${labelled_readings}
WHERE event_time >= TIMESTAMP '2025-10-25 12:00:00'
GROUP BY ALL
ORDER BY city_count DESC, condition_label
