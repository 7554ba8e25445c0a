SELECT condition_label, count(*) AS city_count, count(DISTINCT city) AS city_names
FROM ${topic_readings}
WHERE event_time >= (SELECT max(sent_at) FROM topic_messages) - INTERVAL 24 HOUR
GROUP BY ALL
