WITH documents AS (
    SELECT *, body_text AS text, put_id = max(put_id) OVER (PARTITION BY object_key) AS is_current
    FROM landing_puts
)
SELECT * FROM ${decoded} WHERE reason IS NULL OR reason = 'too_long'
