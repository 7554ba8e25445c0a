WITH parsed AS (
    SELECT object_key, put_id, try(json(body_text)) AS doc,
        if(json_type(doc, '$.city') = 'VARCHAR', doc ->> 'city', NULL) AS city,
        if(json_type(doc, '$.current.time') = 'VARCHAR', doc ->> '$.current.time', NULL) AS observed
    FROM ${current_objects}
)
SELECT object_key, put_id,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN doc::VARCHAR IN ('{}', '[]', 'null', '""', 'false')
            OR try_cast(doc::VARCHAR AS DOUBLE) = 0 THEN 'empty'
        ELSE if(city IS NULL, 'no_city', 'publishable')
    END AS verdict,
    'landing/' || city || '/' || replace(observed, ':', '-') || '.json' AS expected_key,
    expected_key <> object_key AS misfiled
FROM parsed
