SELECT * FROM landing_puts QUALIFY put_id = max(put_id) OVER (PARTITION BY object_key)
