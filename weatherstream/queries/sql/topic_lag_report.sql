SELECT partition_no, date_trunc('hour', sent_at) AS sent_hour, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 900) AS late,
    list(delay ORDER BY delay)[(50 * count(delay) + 99) // 100] AS p50_lag,
    list(delay ORDER BY delay)[(99 * count(delay) + 99) // 100] AS p99_lag,
    max(delay) AS max_lag
FROM topic_messages
LEFT JOIN (
    SELECT partition_no, offset_no, floor(epoch(sent_at - utc_time))::BIGINT AS delay
    FROM ${topic_readings}
) USING (partition_no, offset_no)
GROUP BY ALL
