SELECT * EXCLUDE (partition_no, offset_no, sent_at)
FROM ${storable_messages}
WHERE city IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, event_time ORDER BY sent_at, partition_no, offset_no
) = 1
