WITH landed AS (
    SELECT run_at, city || '/' || file_name AS object_key,
        run_at = min(run_at) OVER (PARTITION BY object_key) AS is_new
    FROM cities JOIN ${answers} USING (lat, lng)
)
SELECT run_at,
    (SELECT count(*) FROM cities) AS cities_asked,
    (SELECT count(*) FROM cities) - count(object_key) AS cities_failed,
    count(DISTINCT object_key) AS objects_written,
    count(DISTINCT object_key) FILTER (is_new) AS objects_new,
    count(object_key) AS messages_published
FROM (SELECT DISTINCT run_at FROM api_responses) LEFT JOIN landed USING (run_at)
GROUP BY run_at
