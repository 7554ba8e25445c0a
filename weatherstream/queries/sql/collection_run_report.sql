SELECT run_at, count(*) AS calls,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timed_out,
    calls - succeeded - throttled - timed_out AS failed,
    calls - count(DISTINCT (lat, lng)) AS repeat_calls,
    list(elapsed_ms ORDER BY elapsed_ms)[(50 * count(elapsed_ms) + 99) // 100] AS p50_ms,
    list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms,
    max(requested_at) AS last_request
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY run_at
