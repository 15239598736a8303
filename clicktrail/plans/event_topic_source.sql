SELECT key, value, topic, kafka_partition AS partition, kafka_offset AS "offset",
       CAST(msg_ts AS TIMESTAMP) AS "timestamp"
FROM event_messages
