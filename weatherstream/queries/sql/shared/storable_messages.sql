SELECT * EXCLUDE (msg_key, msg_value, reason) FROM ${decoded_messages} WHERE reason IS NULL
