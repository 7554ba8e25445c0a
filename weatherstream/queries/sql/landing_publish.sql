SELECT entry.put_id, entry.run_at, object_key,
    try(held.body_text ->> 'city') AS msg_key, held.body_text AS msg_value
FROM landing_puts entry JOIN ${current_objects} held USING (object_key)
WHERE try(json_type(held.body_text, '$.city')) = 'VARCHAR'
