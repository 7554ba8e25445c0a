-- The readings of the well-formed messages.
SELECT *,
    event_time - to_seconds(utc_offset_seconds) AS utc_time,
    ${condition_label} AS condition_label
FROM ${decoded_messages}
WHERE reason IS NULL OR reason = 'too_long'
