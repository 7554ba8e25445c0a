SELECT object_key,
    nullif(regexp_extract(object_key, '(?s)^landing/(.+)/([^/]+)\.json$', 1), '') AS city_key,
    nullif(regexp_extract(object_key, '(?s)^landing/(.+)/([^/]+)\.json$', 2), '') AS ts_key,
    put_id, body_text
FROM landing_puts
QUALIFY row_number() OVER (
    PARTITION BY object_key ORDER BY put_at < TIMESTAMP '2025-10-26 01:00:00', put_id DESC
) = 1
