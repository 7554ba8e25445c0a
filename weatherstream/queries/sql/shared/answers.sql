-- The first usable response per run and place.
SELECT *, replace(try(body_text ->> '$.current.time'), ':', '-') || '.json' AS file_name
FROM api_responses
WHERE http_status = 200 AND try(json_type(body_text, '$.current.time')) = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY run_at, lat, lng ORDER BY request_id) = 1
