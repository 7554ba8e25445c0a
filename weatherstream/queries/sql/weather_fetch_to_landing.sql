SELECT object_key, city, run_at, request_id, body_text
FROM ${city_answers}
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY run_at DESC, request_id DESC) = 1
