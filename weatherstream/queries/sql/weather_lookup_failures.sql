WITH called AS (
    SELECT run_at, lat, lng, count(DISTINCT request_id) AS made,
        last(http_status ORDER BY request_id) AS last_status
    FROM api_responses GROUP BY ALL
), asked AS (
    SELECT *, unnest((SELECT list(DISTINCT run_at) FROM api_responses)) AS run_at FROM cities
)
SELECT run_at, city, country, coalesce(made, 0) AS calls, last_status,
    CASE
        WHEN lat IS NULL OR lng IS NULL THEN 'no_coordinates'
        WHEN calls = 0 THEN 'not_called'
        WHEN last_status IS NULL THEN 'timeout'
        WHEN last_status = 200 THEN 'bad_body'
        ELSE 'http_error'
    END AS cause
FROM asked LEFT JOIN called USING (run_at, lat, lng) ANTI JOIN ${answers} USING (run_at, lat, lng)
