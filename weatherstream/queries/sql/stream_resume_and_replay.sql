WITH counted AS (
    SELECT partition_no, count(*) FILTER (reason IS NULL) AS total,
        count(*) FILTER (reason IS NULL AND sent_at < TIMESTAMP '2025-10-27') AS early
    FROM ${decoded_messages} GROUP BY ALL
)
SELECT unnest([1, 2, 3, 4]) AS start_no, partition_no,
    unnest([early, total - early, 0, total]) AS rows_added,
    unnest([early, total, total, 2 * total]) AS rows_total
FROM counted
