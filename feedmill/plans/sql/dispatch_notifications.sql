SELECT notice_id, object_key, brand, country, channel, job FROM routed_messages
