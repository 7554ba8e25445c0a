WITH documents AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
SELECT * FROM ${decoded}
