SELECT msg_id, decode(key) AS party_id FROM event_messages WHERE key IS NOT NULL
