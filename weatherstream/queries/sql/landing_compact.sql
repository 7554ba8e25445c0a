SELECT try_strptime(
        regexp_extract(object_key, '/(\d{4}-\d\d-\d\d)[^/]*$', 1), '%Y-%m-%d'
    )::DATE AS landing_date,
    count(*) AS objects, sum(strlen(body_text))::BIGINT AS body_bytes,
    min(object_key) AS first_key, max(object_key) AS last_key
FROM ${current_objects}
GROUP BY ALL
