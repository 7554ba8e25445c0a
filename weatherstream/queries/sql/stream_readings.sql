SELECT * EXCLUDE (partition_no, offset_no, sent_at) FROM ${storable_messages}
