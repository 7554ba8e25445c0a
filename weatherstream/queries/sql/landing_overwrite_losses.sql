SELECT object_key, count(*) AS puts,
    count(DISTINCT (latitude, longitude, utc_offset_seconds)) - 1 AS lost,
    max(put_id) AS last_put_id,
    if(count(DISTINCT (latitude, longitude)) > 1, 'namesake', 'clock_change') AS cause
FROM ${decoded_puts}
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND utc_offset_seconds IS NOT NULL
GROUP BY object_key
HAVING lost > 0
