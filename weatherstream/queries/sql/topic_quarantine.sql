SELECT partition_no, offset_no, reason,
    offset_no = min(offset_no) OVER (PARTITION BY partition_no) AS first_in_partition, msg_value
FROM ${decoded_messages}
WHERE msg_value IS NOT NULL AND reason IS NOT NULL
