SELECT put_id, put.city, put.event_time, count(sent_at) AS messages, min(sent_at) AS first_sent_at,
    date_sub('millisecond', put_at, first_sent_at) AS delay_ms
FROM ${decoded_puts} put
LEFT JOIN ${topic_readings} sent
    ON sent.city = put.city AND sent.event_time = put.event_time
    AND sent_at BETWEEN put_at AND put_at + INTERVAL 15 MINUTE
WHERE put.city IS NOT NULL AND put.event_time IS NOT NULL
GROUP BY put_id, put.city, put.event_time, put_at
