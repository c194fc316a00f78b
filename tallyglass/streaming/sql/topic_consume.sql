-- Each record of the authorization topic, once.
SELECT DISTINCT partition_id, log_offset, log_ts, msg_key, msg_value FROM topic_records WHERE topic = 'auth-events'
