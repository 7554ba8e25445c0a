WITH sightings AS (
    SELECT city, event_time, 'landing' AS stage FROM ${decoded_puts} WHERE is_current
    UNION ALL SELECT city, event_time, 'topic' FROM ${topic_readings}
    UNION ALL SELECT city, event_time, 'store' FROM weather_readings
), pairs AS (
    SELECT city, event_time, count(*) FILTER (stage = 'landing') AS landed,
        count(*) FILTER (stage = 'topic') AS sent, count(*) FILTER (stage = 'store') AS kept
    FROM sightings WHERE city IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT event_time::DATE AS event_date,
    landed > 0 AS in_landing, sent > 0 AS in_topic, kept > 0 AS in_store,
    count(*) AS observations, sum(sent)::BIGINT AS topic_rows, sum(kept)::BIGINT AS store_rows
FROM pairs
GROUP BY ALL
